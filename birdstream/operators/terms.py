"""Tracked terms: cleaning the term list and matching post text against it."""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from birdstream.functions import json as J
from birdstream.functions.text import term_name, term_tokens
from birdstream.operators.latest import latest_by
from birdstream.operators.posts import with_doc
from birdstream.streaming.runner import written


def effective_terms(track_terms: DataFrame) -> DataFrame:
    """Enabled, non-null terms reduced to their tokens, one row per (pipeline, term).

    ``term_ids`` lists the ids of the rows giving the term in ascending order
    and ``first_added`` is the earliest time among them.
    """
    return (
        track_terms.filter(F.col("enabled") & F.col("term").isNotNull())
        .withColumn("term", term_name("term"))
        .filter(F.col("term") != "")
        .groupBy("pipeline", "term")
        .agg(F.sort_array(F.collect_list("term_id")).alias("term_ids"), F.min("added_at").alias("first_added"))
    )


def pipeline_terms(track_terms: DataFrame, pipeline: str = "producer") -> DataFrame:
    """Distinct effective terms (column ``term``) of one pipeline."""
    rows = track_terms.filter((F.col("pipeline") == pipeline) & F.col("enabled") & F.col("term").isNotNull())
    return rows.select(term_name("term").alias("term")).filter(F.col("term") != "").distinct()


def with_text_tokens(records: DataFrame, text_col: str = "value", keep_doc: bool = False) -> DataFrame:
    """Add ``tokens``: keyword tokens of the top-level ``text`` string of a
    strict-JSON object value (NULL when there is no such text).  ``keep_doc``
    leaves the parsed ``doc`` for other fields."""
    tokened = with_doc(records, text_col).withColumn("tokens", term_tokens(J.post_text("doc")))
    return tokened if keep_doc else tokened.drop("doc")


def matched_term_names(tokens: Column, names: list[str]) -> Column:
    """Sorted names of the terms (of ``names``) whose tokens all occur in ``tokens``.

    Terms are filed under the CRC-32 of their longest token.  A record looks up
    its own tokens there and compares only the terms it finds, so its cost does
    not depend on how many terms there are.
    """
    places = 1 << len(names).bit_length() + 1
    filed: list[list[str]] = [[] for _ in range(places)]
    for name in sorted(names):
        filed[zlib.crc32(max(name.split(" "), key=len).encode()) % places].append(name)
    table = F.split(F.lit("\n".join("\t".join(place) for place in filed)), "\n")
    found = F.transform(F.array_distinct(tokens), lambda t: F.get(table, (F.crc32(t) % places).cast("int")))
    near = F.array_distinct(F.flatten(F.transform(F.filter(found, lambda place: place != ""), lambda place: F.split(place, "\t"))))
    return F.sort_array(F.filter(near, lambda name: F.size(F.array_except(F.split(name, " "), tokens)) == 0))


def with_matched_terms(records: DataFrame, terms: DataFrame, text_col: str = "value", keep_doc: bool = False) -> DataFrame:
    """Add ``tokens`` and ``terms``: the sorted names of matched terms ([] if none).

    ``terms`` holds one column ``term`` of distinct effective term names.  The
    list is configuration, so it is read once and becomes part of the plan:
    matching is a map-side filter, in batch and in a stream, for a list of any
    length.  A term list without any usable term is an error.
    """
    names = sorted({r.term for r in terms.collect()})
    if not names:
        raise ValueError("no usable tracked term")
    tokened = with_text_tokens(records, text_col, keep_doc)
    empty = F.array().cast("array<string>")
    return tokened.withColumn("terms", F.coalesce(matched_term_names(F.col("tokens"), names), empty))


def keyword_match(records: DataFrame, terms: DataFrame, text_col: str = "value") -> DataFrame:
    """Records whose text holds every token of at least one term, unchanged."""
    cols = records.columns
    return with_matched_terms(records, terms, text_col).filter(F.size("terms") > 0).select(*cols)


def literal_terms(spark, names: list[str]) -> DataFrame:
    """Term names given in code (``kafka``, ``bitcoin``...) as a term DataFrame."""
    cleaned = spark.createDataFrame([(n,) for n in names], "raw STRING").select(term_name("raw").alias("term"))
    return cleaned.filter(F.col("term") != "").distinct()


def suggested_terms(records: DataFrame, terms: DataFrame, work: str) -> DataFrame:
    """Words that are more frequent in the posts with a tracked term than in all posts.

    Each post counts once, in its latest version.  ``score`` weighs how much
    more frequent a word is by how many of the term's posts have it.  The posts'
    words are kept in the new folder ``work``; groups are counted before they are
    shuffled.  ``terms`` is read as in :func:`with_matched_terms`.
    """
    names = sorted({r.term for r in terms.collect()})
    rows = with_text_tokens(records, keep_doc=True).select(
        J.post_id("doc").alias("id"), F.array_distinct("tokens").alias("tokens"), "timestamp", "partition", "offset")
    latest = latest_by(rows.filter(F.col("id").isNotNull() & F.col("tokens").isNotNull()), ["id"],
                       ["timestamp", "partition", "offset"], keep=["tokens"])
    posts = written(latest.select("tokens", matched_term_names(F.col("tokens"), names).alias("terms")), work)
    total = F.lit(posts.count())
    in_all = posts.select(F.explode("tokens").alias("word")).groupBy("word").agg(F.count("*").alias("in_all"))
    with_term = posts.select(F.explode("terms").alias("term"), "tokens")
    sizes = with_term.groupBy("term").agg(F.count("*").alias("size"))
    both = with_term.select("term", F.explode(F.array_except("tokens", F.split("term", " "))).alias("word")).groupBy(
        "term", "word").agg(F.count("*").alias("posts"))
    here, everywhere = F.col("posts") / F.col("size"), F.col("in_all") / total
    exact = lambda c: c.cast("decimal(19,0)")
    return both.join(in_all, "word").join(sizes, "term").filter(
        exact(F.col("posts")) * exact(total) > exact(F.col("size")) * exact(F.col("in_all"))
    ).select("term", "word", "posts", ((here - everywhere) * here / everywhere).alias("score"))
