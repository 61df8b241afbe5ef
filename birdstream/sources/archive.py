"""Topic archives in the record frame, read as a batch or as a stream.

A topic archive holds the records of one or more topics exactly as a topic
reader delivers them: ``key``, ``value``, ``topic``, ``partition``, ``offset``
and ``timestamp``.  The same frame comes out of Spark's Kafka source once key
and value are cast to text (:mod:`birdstream.sources.kafka`), so every
operator works on a live topic and on its archive alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from birdstream.session import is_file

# Columns of a topic record with key and value decoded as text.
RECORD_SCHEMA = "key STRING, value STRING, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]

# Declared schemas of the other stored tables.
FEED_LINES_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"
INDEX_SCHEMA = "id STRING, value STRING, src_timestamp TIMESTAMP, src_partition INT, src_offset BIGINT"
TRACK_TERMS_SCHEMA = "term_id BIGINT, pipeline STRING, term STRING, enabled BOOLEAN, added_at TIMESTAMP"

SCHEMAS = {
    "tweet_log": RECORD_SCHEMA,
    "connect_log": RECORD_SCHEMA,
    "text_lines": RECORD_SCHEMA,
    "feed_lines": FEED_LINES_SCHEMA,
    "tweet_index": INDEX_SCHEMA,
    "track_terms": TRACK_TERMS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of a stored table with its declared schema (never inferred)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_path(spark: SparkSession, path: str) -> str:
    """``path`` as the streaming file source takes it: a folder as it is, a single file as a glob for it alone.

    Of a folder that another stream writes, Spark reads the files that stream
    has committed; through a glob it would read unfinished ones too.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]" if is_file(spark, path) else path


def stream_table(spark: SparkSession, path: str, schema: str = RECORD_SCHEMA,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path`` (a file or a folder) as they land."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))


def topic_scan(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Read a topic archive as the record frame, nothing parsed or trimmed."""
    if streaming:
        return stream_table(spark, path)
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def replay_from_offsets(records: DataFrame, start_offsets: dict[int, int] | None = None) -> DataFrame:
    """Records at or after a start offset per partition.

    Partitions missing from ``start_offsets`` start at their earliest offset.
    A start that falls in a gap starts at the next stored offset, and a start
    past the end yields nothing for that partition.  The condition is a plain
    filter on ``partition`` and ``offset``, so it reaches the Parquet scan.
    """
    if not start_offsets:
        return records
    cond = None
    for part, start in sorted(start_offsets.items()):
        c = (F.col("partition") == F.lit(int(part))) & (F.col("offset") < F.lit(int(start)))
        cond = c if cond is None else (cond | c)
    return records.filter(~cond)


def replay_from_time(records: DataFrame, start) -> DataFrame:
    """Records of each partition from its first offset whose timestamp is at or after ``start``.

    Later rows of that partition are kept even when their own timestamp is
    older (late rows).  As when a topic reader seeks to a time, the start
    offsets are looked up first, one number per partition; the replay itself is
    then a filter on the scan.  Partitions are numbered from 0.
    """
    later = records.filter(F.col("timestamp") >= F.lit(start).cast("timestamp"))
    starts = {r["partition"]: r["start"] for r in later.groupBy("partition").agg(F.min("offset").alias("start")).collect()}
    if not starts:
        return records.filter(F.lit(False)).select(*RECORD_COLUMNS)
    by_partition = F.split(F.lit(",".join(str(starts.get(p, "")) for p in range(max(starts) + 1))), ",")
    first = F.get(by_partition, F.col("partition")).try_cast("bigint")
    return records.filter((F.col("offset") >= min(starts.values())) & (F.col("offset") >= first)).select(*RECORD_COLUMNS)


# Reference SQL (DuckDB, tables as views) for the archive reads above.
TOPIC_SCAN_SQL = "SELECT key, value, topic, \"partition\", \"offset\", \"timestamp\" FROM tweet_log"

TOPIC_REPLAY_TIME_SQL = """
WITH starts AS (
  SELECT "partition", min("offset") AS start_offset FROM tweet_log
  WHERE "timestamp" >= TIMESTAMPTZ '2026-03-05 00:00:00+00' GROUP BY "partition")
SELECT t.key, t.value, t.topic, t."partition", t."offset", t."timestamp"
FROM tweet_log t JOIN starts s ON t."partition" = s."partition" AND t."offset" >= s.start_offset
"""
