"""Order-dependent operators that stay balanced when one key is huge.

A window partitioned by author or by topic partition puts every row of that
key into one task; one bot author can hold a large share of all rows.  These
operators add a ``slice`` column that grows with the sort order (a minute of
the timestamp, a range of offsets) and run the window per (key, slice), so no
task holds more than one slice of one key.  The answer at a slice boundary
comes from a per-slice summary (one row per key and slice), whose own window
is ordered by slice: it holds as many rows per key as there are slices, not
records.  The summary is taken from the windowed rows, which are already
partitioned by (key, slice), so it adds no shuffle and shares the window's
exchange: the input is read and parsed once.

``slice`` must never decrease along ``order`` within a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SLICE = "_slice"


def with_previous(df: DataFrame, key: list[str], order: list[str], carry: list[str],
                  slice_col: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the previous
    row of the same key in ``order`` (NULL on a key's first row).

    The first row of a slice takes its answer from the summary of the slices,
    every other row from its own slice.  Ties in ``order`` are broken
    arbitrarily, so ``order`` should make rows unique.
    """
    in_slice = Window.partitionBy(*key, _SLICE).orderBy(*order)
    whole_slice = in_slice.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sliced = df.withColumn(_SLICE, slice_col).withColumn("_pos", F.row_number().over(in_slice)).withColumn(
        "_last", F.last(F.struct(*carry)).over(whole_slice))
    inner = sliced.withColumns({prefix + c: F.lag(c).over(in_slice) for c in carry}).filter(F.col("_pos") > 1)
    firsts = sliced.filter(F.col("_pos") == 1).withColumn(
        "_before", F.lag("_last").over(Window.partitionBy(*key).orderBy(_SLICE)))
    firsts = firsts.withColumns({prefix + c: F.col("_before")[c] for c in carry})
    columns = [*df.columns, *[prefix + c for c in carry]]
    return inner.select(*columns).unionByName(firsts.select(*columns))


def with_earlier_max(df: DataFrame, key: list[str], order: list[str], value: str, slice_col: Column, out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` over earlier rows of the same key in ``order``; NULL if none.

    Rows with a null in ``key`` or ``order`` have no place in the order and are
    left out.  Plain equality lets the join with the slice summary use the
    partitioning of the windows, so the rows are shuffled once.
    """
    in_slice = Window.partitionBy(*key, _SLICE).orderBy(*order)
    placed = df.withColumn(_SLICE, slice_col)
    for c in [*key, _SLICE]:
        placed = placed.filter(F.col(c).isNotNull())
    sliced = (
        placed.withColumn("_pos", F.row_number().over(in_slice))
        .withColumn("_within", F.max(value).over(in_slice.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("_slice_max", F.max(value).over(in_slice.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    )
    earlier = Window.partitionBy(*key).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    cols = [*key, _SLICE]
    summary = sliced.filter(F.col("_pos") == 1).select(
        *[F.col(c).alias("_b" + c) for c in cols], F.max("_slice_max").over(earlier).alias("_before"))
    joined = sliced.join(summary, [sliced[c] == summary["_b" + c] for c in cols])
    return joined.withColumn(out, F.greatest("_within", "_before")).select(*df.columns, out)
