"""Clean tables of posts, and the removal of deleted posts from an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birdstream.functions import json as J
from birdstream.operators.latest import latest_by, latest_undeleted
from birdstream.operators.posts import with_doc
from birdstream.operators.words import post_hashtags
from birdstream.sources.archive import RECORD_COLUMNS
from birdstream.streaming.runner import written

ORDER = ["timestamp", "partition", "offset"]
COORDINATES = ["topic", "partition", "offset"]
POST_COLUMNS = ["id", "user_id", "followers", "text", "lang", "created_at", "retweet_of", "hashtags"]


def posts(records: DataFrame) -> DataFrame:
    """Every post once, in its latest version, without deleted ones: :data:`POST_COLUMNS` and
    the coordinates of the record it comes from.  Unreadable fields are null."""
    text = lambda path: J.string_member("doc", path)
    rows = with_doc(records).select(
        J.post_id("doc").alias("id"), J.deleted_id("doc").alias("deleted"), text("$.user.id_str").alias("user_id"),
        J.user_followers("doc").alias("followers"),
        F.coalesce(text("$.extended_tweet.full_text"), text("$.text")).alias("text"), text("$.lang").alias("lang"),
        J.epoch_millis_time(J.member("doc", "$.timestamp_ms")).alias("created_at"),
        text("$.retweeted_status.id_str").alias("retweet_of"), post_hashtags("doc").alias("hashtags"), *ORDER,
    )
    return latest_undeleted(rows, ORDER, [*POST_COLUMNS[1:], *ORDER])


def authors(post_rows: DataFrame) -> DataFrame:
    """One row per author of :func:`posts`: the follower count and time of the author's latest post."""
    return latest_by(post_rows.filter(F.col("user_id").isNotNull()), ["user_id"], ORDER, keep=["followers", "timestamp"])


def without_deleted_posts(records: DataFrame, work: str) -> DataFrame:
    """Records that hold no deleted post, unchanged; posts inside retweets and envelopes count too.

    A delete notice removes every version and copy, earlier or later.  The ids
    in each record are read once and kept in the new folder ``work``; records
    are then removed by their coordinates, so a post retweeted very often
    brings no messages together in one task.
    """
    ids = written(with_doc(records).select(*COORDINATES, J.deleted_id("doc").alias("deleted"),
                                           F.when(F.col("doc").isNotNull(), J.embedded_ids("doc")).alias("ids")), work)
    deleted = ids.select(F.col("deleted").alias("id")).filter(F.col("id").isNotNull()).distinct()
    hit = ids.select(*COORDINATES, F.explode("ids").alias("id")).join(deleted, "id", "left_semi")
    return records.join(hit.select(*COORDINATES).distinct(), COORDINATES, "left_anti").select(*RECORD_COLUMNS)
