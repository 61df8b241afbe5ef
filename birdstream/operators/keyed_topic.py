"""Give the records of a topic keys, so that what belongs together stays in order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birdstream.functions import json as J
from birdstream.operators.posts import with_doc

ORDER = ["timestamp", "partition", "offset"]


def keyed_by_post(records: DataFrame, partitions: int = 6) -> DataFrame:
    """Records keyed by the post they hold or delete, each with a new ``partition`` and ``offset``.

    All records are sorted by time over many tasks, and offsets rise along that
    order, with gaps.  So they rise within each partition too, and a post with
    very many records needs no task of its own.  Records without a key are dealt
    over all partitions.  A row stored twice counts once.
    """
    once = records.dropDuplicates(["topic", "partition", "offset"])
    ordered = with_doc(once.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER))
    keyed = ordered.select(
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
        F.coalesce(J.post_id("doc"), J.deleted_id("doc")).alias("key"), "value", "timestamp",
        F.monotonically_increasing_id().alias("offset"))
    dealt = F.when(F.col("key").isNotNull(), F.xxhash64("key")).otherwise(F.xxhash64("src_partition", "src_offset"))
    return keyed.select("src_partition", "src_offset", "key", "value", "timestamp",
                        F.pmod(dealt, F.lit(partitions)).cast("int").alias("partition"), "offset")
