"""Per-record operators: ids, coordinates, quarantine, routing and kinds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from birdstream.functions import json as J
from birdstream.operators.posts import with_doc, with_json

STATUS_TOPIC = "twitter_status_connect"
DELETE_TOPIC = "twitter_delete_connect"


def coordinate_ids(records: DataFrame) -> DataFrame:
    """``topic_partition_offset`` for every record; the value is never read."""
    return records.select(
        "partition", "offset",
        F.concat_ws("_", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string")).alias("coord_id"),
    )


def tweet_ids(records: DataFrame) -> DataFrame:
    """Document id of every record, NULL where no usable id exists."""
    return with_doc(records).select("partition", "offset", J.post_id("doc").alias("id"))


def follower_counts(records: DataFrame) -> DataFrame:
    """Author follower count of every record; every failure gives 0."""
    return with_doc(records).select("partition", "offset", J.follower_count("doc").alias("followers"))


def reject_reason(value: Column, doc_any: Column, id_col: Column) -> Column:
    """First reason that applies, or NULL for a record with a usable id.

    ``null_value``, ``malformed_json`` (not strict JSON, blank included),
    ``missing_id`` (top level not an object, or no ``id_str``) and
    ``invalid_id`` (``id_str`` null, empty, object or array).
    """
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(doc_any.isNull(), F.lit("malformed_json"))
        .when(F.col("doc").isNull() | ~J.has_member("doc", "$.id_str"), F.lit("missing_id"))
        .when(id_col.isNull(), F.lit("invalid_id"))
    )


def with_reject_reason(records: DataFrame) -> DataFrame:
    """Add ``id`` (NULL unless usable) and ``reason`` (NULL when valid)."""
    parsed = with_json(records).withColumn("id", J.post_id("doc"))
    return parsed.withColumn("reason", reject_reason(F.col("value"), F.col("json"), F.col("id"))).drop("json", "doc")


def quarantine_flags(records: DataFrame) -> DataFrame:
    """One row per record: ``valid``, the reject ``reason`` and the usable ``id``."""
    return with_reject_reason(records).select(
        "partition", "offset", F.col("reason").isNull().alias("valid"), "reason", "id"
    )


def split_valid(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid records (with ``id``) and rejects (with ``reason``), from one parse each."""
    tagged = with_reject_reason(records)
    valid = tagged.filter(F.col("reason").isNull()).drop("reason")
    rejected = tagged.filter(F.col("reason").isNotNull()).drop("id")
    return valid, rejected


def important(records: DataFrame, threshold: int = 10000) -> DataFrame:
    """Records whose author has strictly more than ``threshold`` followers,
    unchanged, with the count in ``followers``."""
    return (
        with_doc(records)
        .withColumn("followers", J.follower_count("doc"))
        .drop("doc")
        .filter(F.col("followers") > F.lit(threshold))
    )


def route_kind(records: DataFrame) -> DataFrame:
    """Add ``target``: the delete topic for delete notices, the status topic for
    records with a usable id, NULL for everything else."""
    parsed = with_doc(records)
    return parsed.withColumn(
        "target",
        F.when(J.deleted_id("doc").isNotNull(), F.lit(DELETE_TOPIC))
        .when(J.post_id("doc").isNotNull(), F.lit(STATUS_TOPIC)),
    ).drop("doc")


def route_statuses_deletes(records: DataFrame, process_deletes: bool = False) -> DataFrame:
    """Statuses and (when enabled) delete notices tagged with their target topic."""
    routed = route_kind(records).filter(F.col("target").isNotNull())
    if not process_deletes:
        routed = routed.filter(F.col("target") != DELETE_TOPIC)
    return routed


def message_kind(value: Column) -> Column:
    """Kind of a post-topic message: null, malformed, delete, limit, post or other."""
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(F.col("json").isNull(), F.lit("malformed"))
        .when(F.col("doc").isNull(), F.lit("other"))
        .when(J.has_member("doc", "$.delete"), F.lit("delete"))
        .when(J.has_member("doc", "$.limit"), F.lit("limit"))
        .when(
            J.has_member("doc", "$.id_str") | J.has_member("doc", "$.user") | J.has_member("doc", "$.text"),
            F.lit("post"),
        )
        .otherwise(F.lit("other"))
    )


def message_kind_counts(records: DataFrame) -> DataFrame:
    """Records and distinct value texts per message kind.

    Distinct values are counted on their SHA-256, so the distinct step
    shuffles 32 bytes per record instead of the value.
    """
    kinds = with_json(records).select(message_kind(F.col("value")).alias("kind"), F.sha2("value", 256).alias("h"))
    return kinds.groupBy("kind").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("h").alias("distinct_values"),
    )


# Reference SQL (DuckDB) for coordinate ids.
COORDINATE_IDS_SQL = """
SELECT "partition", "offset", topic || '_' || CAST("partition" AS VARCHAR) || '_' || CAST("offset" AS VARCHAR) AS coord_id
FROM tweet_log
"""
