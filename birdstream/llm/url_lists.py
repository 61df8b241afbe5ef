"""Judging captured URLs by the lists that were in force when they were fetched.

A list is a history of dated entries.  Each entry becomes an interval from its
date to the next change of the same entry, and a capture is matched with the
intervals that cover its fetch time.  The most specific entry decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK, ALLOW, REMOVE = "block", "allow", "remove"
END_OF_TIME = "9999-12-31"


def validity(entries: DataFrame) -> DataFrame:
    """Intervals ``entry, action, valid_from, valid_to`` from ``entry, action, listed_at``.

    Entries are a domain (``example.com``, which covers its subdomains) or a
    host with the start of a path (``www.example.com/a``); case does not matter.
    ``remove`` ends an entry.  Of several changes at one time ``remove`` wins,
    then ``block``.  Rows with a null are ignored; repeated rows count once.
    """
    known = entries.select(F.lower(F.rtrim("entry", F.lit("/"))).alias("entry"), "action", "listed_at").where(
        F.col("entry").isNotNull() & F.col("action").isin(BLOCK, ALLOW, REMOVE) & F.col("listed_at").isNotNull())
    changes = known.groupBy("entry", "listed_at").agg(F.max("action").alias("action"))
    following = F.lead("listed_at").over(Window.partitionBy("entry").orderBy("listed_at"))
    return changes.select("entry", "action", F.col("listed_at").alias("valid_from"),
                          F.coalesce(following, F.lit(END_OF_TIME).cast("timestamp")).alias("valid_to")).where(
        F.col("action") != REMOVE)


def lookup_entries(url: Column) -> Column:
    """Every entry that could cover a URL: its host, the domains above it, and the starts of its path."""
    host = F.rtrim(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit("."))
    path = F.split(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*/([^?#]*)", 1), "/")
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    paths = F.transform(F.sequence(F.lit(1), F.size(path)),
                        lambda k: F.concat(host, F.lit("/"), F.lower(F.array_join(F.slice(path, F.lit(1), k), "/"))))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(F.array_distinct(F.concat(domains, paths)))


def list_verdicts(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``list_entry``, ``list_action`` and ``blocked`` to captures with ``url`` and ``fetched_at``.

    The longest entry in force at ``fetched_at`` decides, from its date on and
    until just before its next change.  Where none is in force, or URL or time
    is null, entry and action are null and the capture is not blocked.  Every
    row and column is kept, repeated ones too.  Each URL and time is looked up
    once, so a popular page costs one lookup per fetch time.
    """
    looked_up = captures.where("url is not null and fetched_at is not null").select(
        F.col("url").alias("_url"), F.col("fetched_at").alias("_at")).distinct()
    keys = looked_up.select("_url", "_at", F.explode(lookup_entries(F.col("_url"))).alias("entry"))
    in_force = (F.col("_at") >= F.col("valid_from")) & (F.col("_at") < F.col("valid_to"))
    hits = keys.join(validity(entries), "entry").where(in_force)
    best = hits.groupBy("_url", "_at").agg(F.max(F.struct(F.length("entry"), "entry", "action")).alias("_best")).select(
        "_url", "_at", F.col("_best.entry").alias("list_entry"), F.col("_best.action").alias("list_action"))
    kept = [F.col(f"`{c}`") for c in captures.columns if c not in ("list_entry", "list_action", "blocked")]
    joined = captures.select("url", "fetched_at", F.struct(*kept).alias("row")).join(
        best, (F.col("url") == F.col("_url")) & (F.col("fetched_at") == F.col("_at")), "left")
    return joined.select("row.*", "list_entry", "list_action", F.coalesce(F.col("list_action") == BLOCK, F.lit(False)).alias("blocked"))
