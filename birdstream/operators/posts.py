"""Parse a record's value once and expose the fields the jobs read.

The two scans of a value (see :mod:`birdstream.functions.json`) come out of a
one-element ``inline`` generator rather than a plain projection.  A filter on
a parsed field cannot be pushed below a generator, and each scan appears once
in it, so the optimizer keeps one parse per record instead of copying the
parse into every expression and filter that uses the document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birdstream.functions import json as J


def _scanned(df: DataFrame, text_col: str) -> DataFrame:
    row = F.struct(J.array_wrapped(text_col).alias("_wrapped"), J.object_wrapped_keys(text_col).alias("_keys"))
    return df.select("*", F.inline(F.array(row)))


def with_doc(df: DataFrame, text_col: str = "value") -> DataFrame:
    """Add ``doc``: the strict-JSON variant of ``text_col`` when its top level
    is an object, else NULL.

    Later projections read all their fields from ``doc``.
    """
    doc = F.when(J.is_object_text(text_col), J.strict_from("_wrapped", "_keys"))
    return _scanned(df, text_col).withColumn("doc", doc).drop("_wrapped", "_keys")


def with_json(df: DataFrame, text_col: str = "value") -> DataFrame:
    """Add ``json``: the strict-JSON variant of any top level (NULL if malformed)
    and ``doc``: the same when the top level is an object."""
    parsed = _scanned(df, text_col).withColumn("json", J.strict_from("_wrapped", "_keys")).drop("_wrapped", "_keys")
    return parsed.withColumn("doc", F.when(J.is_object_text(text_col), F.col("json")))


def with_followers(df: DataFrame, text_col: str = "value", name: str = "followers") -> DataFrame:
    """Add the follower count of the follower filter (every failure is 0)."""
    return with_doc(df, text_col).withColumn(name, J.follower_count("doc")).drop("doc")
