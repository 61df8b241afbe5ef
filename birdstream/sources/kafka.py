"""Options for reading and writing live topics with Spark's Kafka connector.

The connector jar must be on the classpath.  Readers cast key and value to
text, which gives the record frame of :mod:`birdstream.sources.archive`.
Writers take ``key`` and ``value`` only; a ``partition`` column would pin
records to partitions, so it is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Producer settings for safe, batched, compressed writes.
SAFE_PRODUCER = {
    "kafka.enable.idempotence": "true",
    "kafka.acks": "all",
    "kafka.retries": "2147483647",
    "kafka.max.in.flight.requests.per.connection": "5",
    "kafka.compression.type": "snappy",
    "kafka.linger.ms": "20",
    "kafka.batch.size": "32768",
}


def read_topic(spark: SparkSession, servers: str, topic: str, streaming: bool = True,
               starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A topic as the record frame; reads start at the earliest offset by default."""
    reader = (spark.readStream if streaming else spark.read).format("kafka")
    reader = reader.option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    reader = reader.option("startingOffsets", starting_offsets)
    if streaming and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        "topic", "partition", "offset", "timestamp",
    )


def send(records: DataFrame, servers: str, topic: str) -> None:
    """Publish a batch of records (``key``, ``value``) with the safe producer settings."""
    options = {"kafka.bootstrap.servers": servers, "topic": topic, **SAFE_PRODUCER}
    records.select("key", "value").write.format("kafka").options(**options).save()


def topic_writer(records: DataFrame, servers: str, topic: str | None, checkpoint: str):
    """A stream writer that publishes ``key`` and ``value`` (and ``topic`` when
    ``topic`` is None, to route rows) with the safe producer settings."""
    cols = ["key", "value"] + (["topic"] if topic is None else [])
    writer = records.select(*cols).writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
    for k, v in SAFE_PRODUCER.items():
        writer = writer.option(k, v)
    if topic is not None:
        writer = writer.option("topic", topic)
    return writer.option("checkpointLocation", checkpoint)
