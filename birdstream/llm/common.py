"""Helpers shared by the corpus operators: tables, stored intermediates, samples."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from birdstream.session import run_dir

HASH_SPACE = 1 << 40
PARTS = 64
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str, free_shuffles: bool = False) -> DataFrame:
    """Write ``df`` to a new folder that every executor reaches, and read it back.

    The result no longer depends on the steps before it, so it is computed
    once however often it is read, and survives the loss of executors.  With
    ``free_shuffles`` Spark gives the disk space of the write's shuffles back
    at its end, not when their last reference is collected.
    """
    path, conf = run_dir(df.sparkSession, job), df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, str(free_shuffles or before == "true").lower())
    try:
        df.write.parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often it is used."""
    return F.transform(F.array(value), body)[0]


def hash_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, chosen by a hash of ``key``; all rows where there are fewer.

    The choice depends on the values alone, so a task that runs again picks
    the same rows.
    """
    total = df.count()
    if total <= rows:
        return df
    picked = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(HASH_SPACE))
    return df.where(picked < int(HASH_SPACE * rows / total))


def crc_fold(key: Column, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its key as text, modulo ``folds``."""
    return F.coalesce(F.crc32(key.cast("string")) % folds, F.lit(-1))


def part_of(*columns: str) -> Column:
    """The part, of :data:`PARTS`, in which a row of a large group is joined; see :func:`join_in_parts`."""
    return F.pmod(F.xxhash64(*columns), F.lit(PARTS)).cast("int")


def parts_held(part: Column) -> Column:
    """Aggregate: the parts in which a group has rows, one bit for each."""
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), part))


def join_in_parts(rows: DataFrame, answers: DataFrame, key: str, part: Column) -> DataFrame:
    """``rows`` with the answer to their ``key``, where any key may hold a large share of all rows.

    ``answers`` has one row for each ``key``, and in ``parts`` what :func:`parts_held`
    finds for its rows.  The answer is repeated once for each part that has rows, so
    a large group is joined in up to :data:`PARTS` tasks and a small one costs no more rows than it has.
    """
    held = F.filter(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: F.getbit("parts", i) == 1)
    repeated = answers.withColumn("part", F.explode(held)).drop("parts")
    return rows.withColumn("part", part).join(repeated, [key, "part"]).drop("part")
