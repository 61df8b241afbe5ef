"""Every post once, from all places that hold a copy of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from birdstream.functions import json as J
from birdstream.operators.formats import STATUS_TOPIC, with_payload
from birdstream.operators.latest import latest_by
from birdstream.operators.posts import with_doc
from birdstream.sources.feed import with_clean_value

# From the least to the most trusted.
SOURCES = ["connector", "feed", "index", "topic"]
PLACE = ["timestamp", "partition", "offset", "name", "line_no"]


def _capture(source: str, path: str, id_text: Column) -> Column:
    """The post at ``path`` of a document as one capture."""
    text = lambda field: J.string_member("doc", f"{path}.{field}")
    return F.struct(
        id_text.alias("id"), F.lit(path == "$").alias("direct"), F.lit(SOURCES.index(source)).alias("rank"),
        text("user.id_str").alias("user_id"), F.coalesce(text("extended_tweet.full_text"), text("text")).alias("text"),
    )


def _captures(rows: DataFrame, source: str, place: dict[str, Column]) -> DataFrame:
    """The post in each ``value`` and the original of a retweet inside it; rows without a usable id hold none."""
    ids = with_doc(rows).select("*", J.post_id("doc").alias("_id"), J.id_at("doc", "$.retweeted_status.id_str").alias("_original"))
    both = F.array(_capture(source, "$", F.col("_id")), _capture(source, "$.retweeted_status", F.col("_original")))
    return _placed(ids.filter(F.col("_id").isNotNull()), F.inline(both), place)


def _placed(rows: DataFrame, captures: Column, place: dict[str, Column]) -> DataFrame:
    """Captures with where each stands in its source; a source leaves the parts it lacks null."""
    types = dict(zip(PLACE, ["timestamp", "int", "bigint", "string", "bigint"]))
    held = [place.get(c, F.lit(None)).cast(types[c]).alias(f"at_{c}") for c in PLACE]
    return rows.select(*held, captures).filter(F.col("id").isNotNull())


def unified_posts(records: DataFrame, index: DataFrame, lines: DataFrame, connector: DataFrame) -> DataFrame:
    """One row per post id: ``id``, ``source``, ``embedded``, ``user_id`` and ``text``.

    A post of its own counts before one embedded in a retweet, then the more
    trusted source (topic, index, feed, connector), then the latest capture.
    """
    coordinates = {c: F.col(c) for c in ("timestamp", "partition", "offset")}
    in_index = {"timestamp": F.col("src_timestamp"), "partition": F.col("src_partition"), "offset": F.col("src_offset"),
                "name": F.col("document")}
    statuses = with_payload(connector.filter(F.col("topic") == STATUS_TOPIC))
    status_id = F.when(F.col("enveloped"), J.id_at("doc", "$.payload.id_str")).otherwise(J.post_id("doc"))
    text = lambda field: J.string_member("payload", f"$.{field}")
    status = F.struct(status_id.alias("id"), F.lit(True).alias("direct"), F.lit(SOURCES.index("connector")).alias("rank"),
                      text("user_id").alias("user_id"), F.coalesce(text("extended_tweet.full_text"), text("text")).alias("text"))
    captures = (
        _captures(records, "topic", coordinates)
        .unionByName(_captures(index.withColumnRenamed("id", "document"), "index", in_index))
        .unionByName(_captures(with_clean_value(lines), "feed", {"name": F.col("file_name"), "line_no": F.col("line_no")}))
        .unionByName(_placed(statuses, F.inline(F.array(status)), coordinates))
    )
    best = latest_by(captures, ["id"], ["direct", "rank", *[f"at_{c}" for c in PLACE]], keep=["direct", "rank", "user_id", "text"])
    names = F.array(*map(F.lit, SOURCES))
    return best.select("id", names[F.col("rank")].alias("source"), (~F.col("direct")).alias("embedded"), "user_id", "text")
