"""Per-author reports over the post topic.

The author of a record is ``user.id_str`` of a strict-JSON object value whose
``user`` is an object and whose id is a non-empty string; authors nested in a
retweeted post do not count.  A few authors (bots, news outlets) write a large
share of all records, so every grouping here is a partial aggregate and every
ordered step runs per (author, minute) slice (see :mod:`birdstream.operators.ordered`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from birdstream.functions import json as J
from birdstream.functions.time import utc_hour, utc_minute
from birdstream.operators.latest import latest_by
from birdstream.operators.ordered import with_previous
from birdstream.operators.posts import with_doc

IMPORTANT_THRESHOLD = 10000
BURST_GAP_SECONDS = 300
BURST_MIN_RECORDS = 20


def author_rows(records: DataFrame) -> DataFrame:
    """Records with an author: ``user_id``, ``readable`` (the readable follower
    count or NULL), ``followers`` (the follower-filter count, 0 on failure),
    ``post_id`` (string or number id) and the record coordinates."""
    parsed = with_doc(records)
    readable = J.user_followers("doc")
    return parsed.select(
        J.author_id("doc").alias("user_id"),
        readable.alias("readable"),
        F.coalesce(readable, F.lit(0).cast("bigint")).alias("followers"),
        J.post_id("doc", allow_boolean=False).alias("post_id"),
        "key", "topic", "partition", "offset", "timestamp",
    ).filter(F.col("user_id").isNotNull())


def author_activity(records: DataFrame) -> DataFrame:
    """Records, distinct posts, follower range and first/last seen per author."""
    return author_rows(records).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("post_id").alias("posts"),
        F.min("readable").alias("min_followers"),
        F.max("readable").alias("max_followers"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def important_by_author(records: DataFrame, threshold: int = IMPORTANT_THRESHOLD) -> DataFrame:
    """Important records (more than ``threshold`` followers) per author."""
    return (
        author_rows(records)
        .filter(F.col("followers") > threshold)
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("important_records"),
            F.min("followers").alias("min_followers"),
            F.max("followers").alias("max_followers"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
    )


def author_latest_followers(records: DataFrame) -> DataFrame:
    """Follower count of each author's latest record with a readable count."""
    rows = author_rows(records).filter(F.col("readable").isNotNull())
    latest = latest_by(rows, ["user_id"], ["timestamp", "partition", "offset"], keep=["readable", "timestamp"])
    return latest.select("user_id", F.col("readable").alias("followers"), F.col("timestamp").alias("as_of"))


def approx_follower_quantiles(records: DataFrame, probabilities=(0.5, 0.9, 0.99, 0.999),
                              accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of the authors' latest follower counts.

    ``percentile_approx`` keeps a bounded summary per task and merges them, so
    the rank error is at most ``1 / accuracy`` of the count of values.
    """
    latest = author_latest_followers(records)
    probs = [float(p) for p in probabilities]
    summary = latest.agg(F.percentile_approx("followers", probs, accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("v"))
    return summary.select(F.explode(pairs).alias("pv")).select(
        F.col("pv.p").alias("p"), F.col("pv.v").cast("double").alias("followers_approx")
    )


def threshold_crossings(records: DataFrame, threshold: int = IMPORTANT_THRESHOLD) -> DataFrame:
    """Records where an author's readable follower count rises above
    ``threshold`` from at or below it, in (timestamp, partition, offset) order."""
    rows = author_rows(records).filter(F.col("readable").isNotNull())
    ordered = with_previous(
        rows, ["user_id"], ["timestamp", "partition", "offset"], ["readable"], utc_minute("timestamp")
    )
    return ordered.filter(
        (F.col("readable") > threshold) & (F.col("prev_readable") <= threshold)
    ).select(
        "user_id", "partition", "offset", F.col("timestamp").alias("crossed_at"),
        F.col("readable").alias("followers"), F.col("prev_readable").alias("previous_followers"),
    )


def author_history(records: DataFrame, threshold: int = IMPORTANT_THRESHOLD) -> DataFrame:
    """One row per author and period with an unchanged profile, numbered in ``version``.

    Periods follow (timestamp, partition, offset); ``valid_to`` is the start of
    the next one.  Only the first record of each period meets the others of its
    author in one task.
    """
    text = lambda name: J.string_member("doc", f"$.user.{name}").alias(name)
    verified = J.member("doc", "$.user.verified")
    followers = J.user_followers("doc")
    profile = F.struct(
        text("screen_name"), text("name"), text("location"),
        F.when(J.json_type(verified) == "BOOLEAN", F.variant_get(verified, "$", "boolean")).alias("verified"),
        (followers > threshold).alias("important"))
    order = ["timestamp", "partition", "offset"]
    rows = with_doc(records).select(J.author_id("doc").alias("user_id"), *order, profile.alias("profile"))
    usable = rows.filter(F.col("user_id").isNotNull() & F.col("profile.important").isNotNull())
    compared = with_previous(usable, ["user_id"], order, ["profile"], utc_minute("timestamp"))
    periods = Window.partitionBy("user_id").orderBy(*order)
    return compared.filter(~F.col("profile").eqNullSafe(F.col("prev_profile"))).select(
        "user_id", F.row_number().over(periods).cast("bigint").alias("version"), "profile.*",
        F.col("timestamp").alias("valid_from"), F.lead("timestamp").over(periods).alias("valid_to"))


def author_burst_sessions(records: DataFrame, gap_seconds: int = BURST_GAP_SECONDS,
                          min_records: int = BURST_MIN_RECORDS) -> DataFrame:
    """Runs of an author's records whose consecutive gaps stay under ``gap_seconds``.

    A stored row that appears twice counts once; redelivered copies at other
    offsets count.  Sessions with at least ``min_records`` records are kept.
    Records of one minute always belong together, so gaps are looked for
    between one summary row per author and minute.
    """
    if gap_seconds < 60:
        raise ValueError("records are summed up by minute, so the gap must be a minute or more")
    rows = author_rows(records).select("user_id", "topic", "partition", "offset", "timestamp").distinct()
    minutes = rows.groupBy("user_id", utc_minute("timestamp").alias("minute")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("n"))
    by_author = Window.partitionBy("user_id").orderBy("minute")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_author))
    starts = minutes.withColumn("_start", F.when(F.coalesce(gap, F.lit(gap_seconds * 1_000_000)) >= gap_seconds * 1_000_000,
                                                 F.col("first")))
    sessions = starts.withColumn("start_ts", F.max("_start").over(by_author))
    return (
        sessions.groupBy("user_id", "start_ts")
        .agg(F.max("last").alias("end_ts"), F.sum("n").alias("records"))
        .filter(F.col("records") >= min_records)
    )


def with_total(top: DataFrame, records: DataFrame) -> DataFrame:
    """Attach the total record count to a small result as ``_total``.

    Both sides are bounded (the result is a top-k, the total one row), so the
    join on a constant broadcasts one row.
    """
    total = records.agg(F.count(F.lit(1)).alias("_total")).withColumn("_one", F.lit(1))
    return top.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").drop("_one")


def top_authors(records: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` authors with most records and their share of all records."""
    counts = author_rows(records).groupBy("user_id").agg(F.count(F.lit(1)).alias("records"))
    top = counts.orderBy(F.col("records").desc(), F.col("user_id").asc()).limit(k)
    rank = Window.orderBy(F.col("records").desc(), F.col("user_id").asc())
    return (
        with_total(top, records)
        .select(
            F.row_number().over(rank).alias("rank"), "user_id", "records",
            (F.col("records") / F.col("_total")).cast("double").alias("share"),
        )
    )


def key_value_consistency(records: DataFrame) -> DataFrame:
    """Per record key: records whose payload author equals the key, and the rest."""
    parsed = with_doc(records.filter(F.col("key").isNotNull()))
    flagged = parsed.select("key", F.coalesce(J.author_id("doc") == F.col("key"), F.lit(False)).alias("ok"))
    return flagged.groupBy("key").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("ok").alias("consistent"),
        F.count_if(~F.col("ok")).alias("inconsistent"),
    )


def approx_distinct_authors(records: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct authors per hour (HyperLogLog++, ``relative_sd`` error)."""
    return (
        author_rows(records)
        .groupBy(utc_hour("timestamp").alias("hour"))
        .agg(F.approx_count_distinct("user_id", relative_sd).cast("double").alias("authors_approx"))
    )
