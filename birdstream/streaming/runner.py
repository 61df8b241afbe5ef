"""Starting, draining and staging streams."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from birdstream.session import exists, finished_writes


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its source; re-raise failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def start(writer, trigger: dict | None = None, path: str | None = None) -> StreamingQuery:
    """Start a configured ``DataStreamWriter``; drain what is available by default."""
    trigger = trigger or {"availableNow": True}
    writer = writer.trigger(**trigger)
    return writer.start(path) if path else writer.start()


def follow(publisher: StreamingQuery, follower, every: str = "1 second") -> None:
    """Run ``follower``, the writer of a stream over what ``publisher`` writes, side by side with it.

    Returns when the publisher has ended and the follower has read all of its
    output.  A failure of either ends both; both go on from their checkpoints.
    """
    following = start(follower, {"processingTime": every})
    try:
        run_to_end(publisher)
        following.processAllAvailable()
    finally:
        publisher.stop()
        following.stop()


def stage_chunks(records: DataFrame, folder: str, max_records: int, order: list[str] | None = None) -> str:
    """Re-land ``records`` as Parquet files of at most ``max_records`` rows.

    A topic source bounds a micro-batch with ``maxOffsetsPerTrigger``; the
    file source can only bound the number of files, so an archive is first
    re-landed in poll-sized files and then streamed one file per batch.  The
    write runs in parallel across the archive's partitions; ``order`` sorts
    rows inside each file.  Returns the folder of the copy.  A job that starts
    again finds the finished copy there, and its checkpoint goes on with it.
    """
    done = finished_writes(records.sparkSession, folder, "copy")
    if done:
        return done[0]
    out = records.sortWithinPartitions(*order) if order else records
    path = f"{folder}/copy=0/attempt=a{uuid.uuid4().hex}"
    out.write.option("maxRecordsPerFile", int(max_records)).mode("errorifexists").parquet(path)
    return finished_writes(records.sparkSession, folder, "copy")[0]


def written(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to the new folder ``path`` and read them back, so later steps do not compute them again."""
    rows.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_output(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Batch read of a stream's Parquet output (an empty frame if nothing landed)."""
    if not exists(spark, path) and schema:
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_attempt(rows: DataFrame, folder: str, batch_id: int, column: str = "batch_id", split_by: str | None = None,
                  max_records: int | None = None) -> str:
    """Write one attempt of a micro-batch to ``folder/<column>=N/attempt=a<id>``.

    Nothing is ever replaced: a batch repeated after a restart lands beside
    the earlier attempt, and readers use :func:`read_attempts` (one attempt
    per batch) or reduce by key.  Spark's commit protocol makes an attempt
    complete only once all its files are written.  ``split_by`` is a column
    with a folder for each of its values; ``max_records`` bounds a file.
    """
    path = f"{folder}/{column}={int(batch_id)}/attempt=a{uuid.uuid4().hex}"
    writer = rows.write.partitionBy(*([split_by] if split_by else []))
    if max_records:
        writer = writer.option("maxRecordsPerFile", int(max_records))
    writer.mode("errorifexists").parquet(path)
    return path


def read_attempts(spark: SparkSession, folder: str, column: str = "batch_id",
                  schema: str | None = None) -> DataFrame:
    """Rows of one finished attempt per batch written by :func:`write_attempt`.

    Without any, the result is empty where ``schema`` is given.
    """
    paths = [path for _, path in sorted(finished_writes(spark, folder, column).items())]
    if not paths and schema:
        return spark.createDataFrame([], schema).drop("attempt")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.option("basePath", folder).parquet(*(paths or [folder])).drop("attempt")
