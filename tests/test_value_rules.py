"""Rules for single values, and outputs with lost or missing parts."""

from __future__ import annotations

from pyspark.sql import functions as F

from birdstream.functions import json as J
from birdstream.functions.text import ascii_words
from birdstream.streaming.runner import read_attempts, write_attempt
from birdstream.streaming.upsert import UpsertTable


def test_times_outside_the_calendar_are_null(spark):
    row = spark.createDataFrame([(9_200_000_000_000_000_000, 0)], "a long, b long").select(
        J.millis_time(F.col("a")), J.millis_time(F.col("b"))).first()
    assert row[0] is None and row[1] is not None


def test_words_of_scripts_without_ascii_letters(spark):
    rows = spark.createDataFrame([("漢字" * 20_000 + " end. 漢字",), ("..a b..",), ("",), ("漢",)], "v string")
    assert [r[0] for r in rows.select(ascii_words("v")).collect()] == [["", "end"], ["", "a", "b"], [""], []]


def test_unfinished_writes_are_not_read(spark, tmp_path):
    folder = str(tmp_path / "out")
    write_attempt(spark.range(100), folder, 0)
    spark.range(10).write.parquet(f"{folder}/batch_id=0/attempt=a0")
    (tmp_path / "out/batch_id=0/attempt=a0/_SUCCESS").unlink()
    assert read_attempts(spark, folder).count() == 100
    table = UpsertTable(str(tmp_path / "table"), ["id"], ["version"], ["id", "version"])
    table.write_batch(spark.range(50).withColumn("version", F.lit(1)), 0)
    spark.range(5).withColumn("version", F.lit(1)).write.parquet(f"{table.path}/_compacted/upto=0/attempt=a0")
    (tmp_path / "table/_compacted/upto=0/attempt=a0/_SUCCESS").unlink()
    assert table.read(spark).count() == 50
