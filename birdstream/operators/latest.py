"""Last write wins: one row per key, chosen by a total order of columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by(df: DataFrame, key: list[str], order: list[str], keep: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the row greatest in ``order``, with columns ``keep``.

    Planned as a partial aggregate with ``max_by`` over a struct (sort-based,
    since the struct holds strings), so each map task first keeps its own
    latest row per key: a key written many times costs one row per task in
    the shuffle, never a whole group in one task.  Input order
    and repeated rows do not change the result.
    """
    keep = keep if keep is not None else [c for c in df.columns if c not in key]
    cols = list(dict.fromkeys([*keep, *order]))
    picked = df.groupBy(*key).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_row"))
    return picked.select(*key, *[F.col("_row")[c].alias(c) for c in keep])


def latest_undeleted(rows: DataFrame, order: list[str], keep: list[str]) -> DataFrame:
    """The latest row per ``id``, without every id that some row names in ``deleted``.

    A row may carry an ``id``, a ``deleted`` id, both or neither, and its place
    in ``order`` does not matter for deletes.  Writes and deletes meet in one
    aggregate, so rows are read and shuffled once.
    """
    written = F.struct(*dict.fromkeys([*keep, *order]))
    events = rows.select(F.inline(F.array(
        F.struct(F.col("id"), written.alias("written")),
        F.struct(F.col("deleted").alias("id"), F.when(F.lit(False), written).alias("written")),
    ))).filter(F.col("id").isNotNull())
    place = F.when(F.col("written").isNotNull(), F.struct(*[F.col("written")[c] for c in order]))
    latest = events.groupBy("id").agg(F.max_by("written", place).alias("written"),
                                      F.count_if(F.col("written").isNull()).alias("deletes"))
    return latest.filter(F.col("deletes") == 0).select("id", *[F.col("written")[c].alias(c) for c in keep])


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, spread_col: str,
                    salts: int = 64, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered in ``rank_col``.

    A group may be huge (every word of an hour), so rows are first split by a
    hash of ``spread_col`` into ``salts`` parts and each part keeps its own
    top ``k``; the final ranking then sorts at most ``salts * k`` rows per
    group.  Exact: a row in a group's top ``k`` is in its part's top ``k``.
    ``order`` must make rows unique within a group for ranks to be stable.
    """
    salt = F.pmod(F.xxhash64(spread_col), F.lit(salts))
    in_part = Window.partitionBy(*group, salt).orderBy(*order)
    candidates = df.withColumn("_r", F.row_number().over(in_part)).filter(F.col("_r") <= k).drop("_r")
    final = Window.partitionBy(*group).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(final)).filter(F.col(rank_col) <= k)
