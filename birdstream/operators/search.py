"""Full-text search over the document index: an inverted index and relevance scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birdstream.operators.terms import with_text_tokens
from birdstream.streaming.runner import written

# How soon further occurrences of a token stop counting, and how much long texts are marked down.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75


def searchable(documents: DataFrame) -> DataFrame:
    """``id`` and ``tokens`` of every document whose ``value`` is strict JSON with a text."""
    return with_text_tokens(documents).filter(F.col("tokens").isNotNull()).select("id", "tokens")


def postings(texts: DataFrame) -> DataFrame:
    """The inverted index of :func:`searchable` rows: ``token``, ``id``, ``times`` and ``length``.

    ``times`` counts the token in the document, ``length`` all its tokens.
    Postings are sorted by token and document over all files, so a search reads
    the parts with its tokens only, and a very common token fills several of them.
    """
    each = texts.select("id", F.size("tokens").alias("length"), F.explode("tokens").alias("token"))
    counted = each.groupBy("token", "id", "length").agg(F.count(F.lit(1)).alias("times"))
    return counted.select("token", "id", "times", "length").repartitionByRange("token", "id").sortWithinPartitions("token", "id")


def search(texts: DataFrame, index: DataFrame, queries: DataFrame) -> DataFrame:
    """``query``, ``id`` and ``score`` for every document with a token of a query.

    ``queries`` has one column ``query``: distinct names, tokens joined by a
    space.  They are configuration, read once, so that the token filter reaches
    the scan.  A document scores for each distinct token it has: more for rare
    tokens and for repeated ones, less in a long text.
    """
    tokens = queries.select("query", F.explode(F.array_distinct(F.split("query", " "))).alias("token"))
    wanted = sorted({r.token for r in tokens.select("token").distinct().collect()})
    total = texts.agg(F.count(F.lit(1)).alias("n"), F.avg(F.size("tokens")).alias("length")).first()
    hits = index.filter(F.col("token").isin(wanted))
    held = hits.groupBy("token").agg(F.count(F.lit(1)).alias("held"))
    rarity = F.log(1 + (total.n - F.col("held") + 0.5) / (F.col("held") + 0.5))
    weighed = tokens.join(held, "token").select("query", "token", rarity.alias("rarity"))
    relative = F.col("length") / F.lit(total.length)
    damped = F.col("times") / (F.col("times") + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative))
    return hits.join(weighed, "token").groupBy("query", "id").agg(F.sum(F.col("rarity") * damped).alias("score"))


def build_and_search(documents: DataFrame, queries: DataFrame, work: str) -> DataFrame:
    """Write the inverted index of ``documents`` under the new folder ``work``, and search it."""
    texts = written(searchable(documents), f"{work}/texts")
    return search(texts, written(postings(texts), f"{work}/postings"), queries)
