"""Word counts with the word-count tokenizer, and hashtags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from birdstream.functions import json as J
from birdstream.functions.text import ascii_words
from birdstream.functions.time import utc_hour
from birdstream.operators.latest import latest_by, top_k_per_group
from birdstream.operators.posts import with_doc


def lowercase_values(lines: DataFrame) -> DataFrame:
    """Every value lower-cased (Unicode, no locale); key and coordinates kept."""
    return lines.select("partition", "offset", "key", F.lower("value").alias("value_lower"))


def split_words(lines: DataFrame) -> DataFrame:
    """One row per word of each value, with its 0-based position."""
    return lines.select("partition", "offset", F.posexplode(ascii_words("value")).alias("pos", "word"))


def word_counts(texts: DataFrame, text_col: str = "value") -> DataFrame:
    """Count of every word (the empty word included) over all texts.

    The aggregate is partial: each task counts its own words before the
    shuffle, so frequent words cost one row per task.
    """
    words = texts.select(F.explode(ascii_words(text_col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def tweet_word_counts(records: DataFrame) -> DataFrame:
    """Word counts over the top-level ``text`` of strict-JSON post records."""
    texts = with_doc(records).select(J.post_text("doc").alias("text")).filter(F.col("text").isNotNull())
    return word_counts(texts, "text")


def top_words_hourly(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-empty words per hour, ties by word."""
    words = lines.select(utc_hour("timestamp").alias("hour"), F.explode(ascii_words("value")).alias("word"))
    counts = words.filter(F.col("word") != "").groupBy("hour", "word").agg(F.count(F.lit(1)).alias("count"))
    top = top_k_per_group(counts, ["hour"], [F.col("count").desc(), F.col("word").asc()], k, "word")
    return top.select("hour", "rank", "word", "count")


def approx_top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent non-empty words of the text topic.

    Counts come from a partial aggregate, which is exact and as cheap as a
    sketch here: the vocabulary is small next to the records, and each task
    sends one row per distinct word.  The top ``k`` is then taken with a
    bounded per-task heap.
    """
    counts = word_counts(lines).filter(F.col("word") != "")
    return counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k).select(
        "word", F.col("count").cast("double").alias("count_approx")
    )


def post_hashtags(doc) -> Column:
    """Distinct lower-cased, non-empty hashtags of a post, in code-point order; [] if none."""
    tags = F.transform(F.try_variant_get(doc, "$.entities.hashtags", "array<variant>"),
                       lambda h: F.lower(J.string_member(h, "$.text")))
    found = F.array_sort(F.array_distinct(F.filter(tags, lambda t: t.isNotNull() & (t != ""))))
    return F.coalesce(found, F.array().cast("array<string>"))


def latest_hashtags(records: DataFrame, allow_boolean: bool = False) -> DataFrame:
    """``id``, ``timestamp`` and ``tags`` of every post in its latest version."""
    posts = with_doc(records).select(
        J.post_id("doc", allow_boolean).alias("id"), "timestamp", "partition", "offset", post_hashtags("doc").alias("tags"),
    ).filter(F.col("id").isNotNull())
    return latest_by(posts, ["id"], ["timestamp", "partition", "offset"], keep=["timestamp", "tags"])


def hashtag_counts(records: DataFrame) -> DataFrame:
    """Distinct posts per lower-cased hashtag, each post in its latest version."""
    tags = latest_hashtags(records).select(F.explode("tags").alias("tag"))
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("posts"))


def hashtag_trends_hourly(records: DataFrame) -> DataFrame:
    """Posts per hour and hashtag, with the hashtag's rank in its hour; equals share a rank.

    Ranks follow from how many hashtags have each number of posts, so no hour
    is sorted as a whole.
    """
    tags = latest_hashtags(records, allow_boolean=True).select(utc_hour("timestamp").alias("hour"), F.explode("tags").alias("tag"))
    counts = tags.groupBy("hour", "tag").agg(F.count(F.lit(1)).alias("posts"))
    above = Window.partitionBy("hour").orderBy(F.col("posts").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.groupBy("hour", "posts").agg(F.count(F.lit(1)).alias("tags")).select(
        "hour", "posts", (F.coalesce(F.sum("tags").over(above), F.lit(0)) + 1).cast("int").alias("rank"))
    return counts.join(ranks, ["hour", "posts"]).select("hour", "tag", "posts", "rank")
