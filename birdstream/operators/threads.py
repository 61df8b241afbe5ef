"""Conversation threads, rebuilt from replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birdstream.functions import json as J
from birdstream.operators.latest import latest_by
from birdstream.operators.posts import with_doc
from birdstream.streaming.runner import written


def parents(records: DataFrame) -> DataFrame:
    """``id`` and ``parent`` (the post it replies to, as named) of every post in its latest version."""
    posts = with_doc(records).select(
        J.post_id("doc").alias("id"), J.string_member("doc", "$.in_reply_to_status_id_str").alias("parent"),
        "timestamp", "partition", "offset").filter(F.col("id").isNotNull())
    return latest_by(posts, ["id"], ["timestamp", "partition", "offset"], keep=["parent"])


def conversation_threads(replies: DataFrame, work: str) -> DataFrame:
    """``id``, ``root_id`` and ``depth`` for each ``id`` with its ``parent``.

    A parent that is no post itself counts as none.  Every round doubles the
    steps that a post looks up, so a thread of depth d takes log2(d) rounds,
    each written below the new folder ``work``.  A round that finds no further
    root leaves only posts in a circle of replies or below one; their root and
    depth are null.
    """
    posts = written(replies, f"{work}/posts")
    known = posts.select(F.col("id").alias("above"))
    state = posts.join(known, posts["parent"] == known["above"], "left").select(
        "id", "above", F.when(F.col("above").isNull(), F.col("id")).alias("root_id"),
        F.when(F.col("above").isNull(), 0).otherwise(1).cast("bigint").alias("steps"))
    before, rounds = -1, 0
    while True:
        state = written(state, f"{work}/round-{rounds}")
        open_posts = state.filter(F.col("root_id").isNull())
        left = open_posts.count()
        if left in (0, before):
            break
        before, rounds = left, rounds + 1
        higher = state.select(F.col("id").alias("above"), F.col("above").alias("_above"), F.col("root_id").alias("_root"),
                              F.col("steps").alias("_steps"))
        moved = open_posts.drop("root_id").join(higher, "above").select(
            "id", F.col("_above").alias("above"), F.col("_root").alias("root_id"), (F.col("steps") + F.col("_steps")).alias("steps"))
        state = state.filter(F.col("root_id").isNotNull()).unionByName(moved)
    return state.select("id", "root_id", F.when(F.col("root_id").isNotNull(), F.col("steps")).alias("depth"))
