"""Reports on the post topic as a log: volume, completeness, order and quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birdstream.functions import json as J
from birdstream.functions.time import millis_between, utc_date, utc_hour, utc_minute
from birdstream.operators.ordered import with_earlier_max
from birdstream.operators.posts import with_doc
from birdstream.operators.records import with_reject_reason

# Offsets per slice of the ordered scans; a slice is at most this many rows.
OFFSET_SLICE = 100_000


def partition_offset_gaps(records: DataFrame) -> DataFrame:
    """Offset range, distinct offsets, missing offsets and stored copies per partition."""
    per_offset = records.groupBy("partition", "offset").agg(F.count(F.lit(1)).alias("_rows"))
    return per_offset.groupBy("partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"),
        (F.max("offset") - F.min("offset") + 1 - F.count(F.lit(1))).alias("missing"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("extra_rows"),
    )


def partition_throughput(records: DataFrame) -> DataFrame:
    """Records, UTF-8 payload bytes and null values per partition and minute."""
    return records.groupBy("partition", utc_minute("timestamp").alias("minute")).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("value_bytes"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    )


def late_record_report(records: DataFrame, min_lateness_ms: int = 60_000) -> DataFrame:
    """Records whose timestamp is at least ``min_lateness_ms`` before the latest
    timestamp of a lower offset in the same partition."""
    rows = records.select("topic", "partition", "offset", "timestamp").dropDuplicates(["topic", "partition", "offset"])
    scanned = with_earlier_max(
        rows, ["topic", "partition"], ["offset"], "timestamp",
        F.floor(F.col("offset") / OFFSET_SLICE), "_latest_before",
    )
    lateness = millis_between("_latest_before", "timestamp")
    return scanned.select("partition", "offset", "timestamp", lateness.alias("lateness_ms")).filter(
        F.col("lateness_ms") >= min_lateness_ms
    )


def redelivery_report(records: DataFrame) -> DataFrame:
    """Per post id carried by several stored records: distinct versions and
    byte-identical redeliveries."""
    parsed = with_doc(records).select(
        J.post_id("doc", allow_boolean=False).alias("id"), "topic", "partition", "offset", "value", "timestamp"
    ).filter(F.col("id").isNotNull())
    # Versions compare values byte for byte; the SHA-256 of a value stands in
    # for it in both shuffles, so they move 32 bytes per record, not the post.
    stored = parsed.withColumn("value", F.sha2("value", 256)).dropDuplicates(["topic", "partition", "offset"])
    versions = stored.groupBy("id", "value").agg(
        F.count(F.lit(1)).alias("_n"), F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last")
    )
    return (
        versions.groupBy("id")
        .agg(
            F.sum("_n").alias("records"),
            F.count(F.lit(1)).alias("versions"),
            F.min("_first").alias("first_ts"),
            F.max("_last").alias("last_ts"),
        )
        .filter(F.col("records") > 1)
        .select("id", "records", "versions", (F.col("records") - F.col("versions")).alias("redeliveries"),
                "first_ts", "last_ts")
    )


def reject_reason_hourly(records: DataFrame) -> DataFrame:
    """Records without a usable document id per hour and reason."""
    tagged = with_reject_reason(records).filter(F.col("reason").isNotNull())
    return tagged.groupBy(utc_hour("timestamp").alias("hour"), "reason").agg(F.count(F.lit(1)).alias("records"))


def rate_limit_losses(records: DataFrame) -> DataFrame:
    """Rate-limit notices per hour with the range of their withheld-post counts."""
    track = J.member("doc", "$.limit.track")
    notices = with_doc(records).select(
        "timestamp", F.when(J.is_integer_value(track), F.try_variant_get(track, "$", "bigint")).alias("track")
    ).filter(F.col("track").isNotNull())
    return notices.groupBy(utc_hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("notices"), F.min("track").alias("min_track"), F.max("track").alias("max_track")
    )


def daily_post_stats(records: DataFrame, threshold: int = 10000) -> DataFrame:
    """Records, distinct posts, distinct authors and important records per UTC day."""
    parsed = with_doc(records).select(
        utc_date("timestamp").alias("day"),
        J.post_id("doc", allow_boolean=False).alias("post_id"),
        J.author_id("doc").alias("user_id"),
        (J.follower_count("doc") > threshold).alias("is_important"),
    )
    return parsed.groupBy("day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("post_id").alias("posts"),
        F.count_distinct("user_id").alias("authors"),
        F.count_if("is_important").alias("important"),
    )


def important_share_hourly(records: DataFrame, threshold: int = 10000) -> DataFrame:
    """Share of records per hour whose author has more than ``threshold`` followers."""
    parsed = with_doc(records).select(
        utc_hour("timestamp").alias("hour"), (J.follower_count("doc") > threshold).alias("is_important")
    )
    return parsed.groupBy("hour").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("is_important").alias("important")
    ).withColumn("share", (F.col("important") / F.col("records")).cast("double"))


def follower_threshold_sweep(records: DataFrame, thresholds=(1000, 10000, 100000, 1000000)) -> DataFrame:
    """Records passing the follower filter at each threshold, in one scan."""
    counted = with_doc(records).select(J.follower_count("doc").alias("f"))
    aggs = [F.count(F.lit(1)).alias("_all")] + [
        F.count_if(F.col("f") > int(t)).alias(f"_t{i}") for i, t in enumerate(thresholds)
    ]
    summary = counted.agg(*aggs)
    pairs = F.array(*[
        F.struct(F.lit(int(t)).cast("bigint").alias("threshold"), F.col(f"_t{i}").alias("passing"))
        for i, t in enumerate(thresholds)
    ])
    return summary.select(F.explode(pairs).alias("t"), "_all").select(
        "t.threshold", "t.passing", (F.col("t.passing") / F.col("_all")).cast("double").alias("share")
    )


def retweet_sources(records: DataFrame) -> DataFrame:
    """Per original post: retweets by distinct retweeting posts in the archive."""
    parsed = with_doc(records).select(
        J.nonempty_string_member("doc", "$.id_str").alias("rid"),
        J.nonempty_string_member("doc", "$.retweeted_status.id_str").alias("original_id"),
        J.string_member("doc", "$.retweeted_status.user.id_str").alias("original_user_id"),
        "timestamp", "partition", "offset",
    ).filter(F.col("rid").isNotNull() & F.col("original_id").isNotNull())
    return parsed.groupBy("original_id").agg(
        F.max_by("original_user_id", F.struct("timestamp", "partition", "offset")).alias("original_user_id"),
        F.count_distinct("rid").alias("retweets"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def delete_notice_audit(records: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Each deleted post id with its notices and whether the index snapshot or
    the archive knows it.

    One parse of the archive feeds one aggregation: every record contributes
    its deleted id (as a notice) and its own post id (as archive evidence).
    """
    parsed = with_doc(records).select(
        "timestamp",
        J.deleted_id("doc").alias("deleted"),
        J.post_id("doc", allow_boolean=False).alias("own"),
    )
    facts = parsed.select(
        "timestamp",
        F.explode(F.array(
            F.struct(F.col("deleted").alias("id"), F.lit(True).alias("notice")),
            F.struct(F.col("own").alias("id"), F.lit(False).alias("notice")),
        )).alias("f"),
    ).select("timestamp", "f.id", "f.notice").filter(F.col("id").isNotNull())
    per_id = facts.groupBy("id").agg(
        F.count_if("notice").alias("notices"),
        F.min(F.when(F.col("notice"), F.col("timestamp"))).alias("first_notice_ts"),
        F.max(~F.col("notice")).alias("in_archive"),
    ).filter(F.col("notices") > 0)
    known = snapshot.select("id").distinct().withColumn("in_snapshot", F.lit(True))
    return per_id.join(known, "id", "left").select(
        "id", "notices", "first_notice_ts",
        F.coalesce("in_snapshot", F.lit(False)).alias("in_snapshot"), "in_archive",
    )


def id_reconcile(left: DataFrame, right: DataFrame, left_name: str, right_name: str) -> DataFrame:
    """Counts of each id on two sides (column ``id``) in one aggregation."""
    tagged = left.select("id", F.lit(True).alias("_left")).unionByName(right.select("id", F.lit(False).alias("_left")))
    return tagged.filter(F.col("id").isNotNull()).groupBy("id").agg(
        F.count_if("_left").alias(left_name), F.count_if(~F.col("_left")).alias(right_name)
    )


# Reference SQL (DuckDB) for the log reports that read no payload.
PARTITION_OFFSET_GAPS_SQL = """
SELECT "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS records,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS extra_rows
FROM tweet_log GROUP BY "partition"
"""

PARTITION_THROUGHPUT_SQL = """
SELECT "partition", time_bucket(INTERVAL '1 minute', "timestamp") AS minute, count(*) AS records,
       coalesce(sum(strlen(value)), 0) AS value_bytes, count(*) FILTER (WHERE value IS NULL) AS null_values
FROM tweet_log GROUP BY 1, 2
"""

LATE_RECORD_REPORT_SQL = """
WITH stored AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM tweet_log),
scanned AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM stored)
SELECT "partition", "offset", "timestamp",
       CAST(floor((epoch_us(latest_before) - epoch_us("timestamp")) / 1000) AS BIGINT) AS lateness_ms
FROM scanned
WHERE latest_before IS NOT NULL AND epoch_us(latest_before) - epoch_us("timestamp") >= 60000000
"""


def delete_lag(records: DataFrame) -> DataFrame:
    """How long deleted posts lived: per post id that has both a record in the
    archive and a delete notice, its first record time, its first notice time
    and the lag between them in milliseconds (negative when the notice came
    first).  One parse of the archive feeds one aggregation by id.
    """
    parsed = with_doc(records).select(
        "timestamp",
        J.deleted_id("doc").alias("deleted"),
        J.post_id("doc", allow_boolean=False).alias("own"),
    )
    facts = parsed.select(
        "timestamp",
        F.explode(F.array(
            F.struct(F.col("deleted").alias("id"), F.lit(True).alias("notice")),
            F.struct(F.col("own").alias("id"), F.lit(False).alias("notice")),
        )).alias("f"),
    ).select("timestamp", "f.id", "f.notice").filter(F.col("id").isNotNull())
    per_id = facts.groupBy("id").agg(
        F.min(F.when(~F.col("notice"), F.col("timestamp"))).alias("first_seen"),
        F.min(F.when(F.col("notice"), F.col("timestamp"))).alias("first_deleted"),
    )
    both = per_id.filter(F.col("first_seen").isNotNull() & F.col("first_deleted").isNotNull())
    return both.withColumn("lag_ms", millis_between("first_deleted", "first_seen"))
