"""Influence of authors in the retweet network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birdstream.functions import json as J
from birdstream.operators.latest import latest_by
from birdstream.operators.posts import with_doc
from birdstream.streaming.runner import written

# Share of an author's influence that goes to those they retweet.
PASSED_ON = 0.85
STEPS_PER_ROUND = 4


def retweets(records: DataFrame) -> DataFrame:
    """``source`` retweeted ``target`` ``times`` times; each retweeting post counts once, in its latest version."""
    path = "$.retweeted_status.user.id_str"
    posts = with_doc(records).select(
        J.nonempty_string_member("doc", "$.id_str").alias("id"), J.author_id("doc").alias("source"),
        J.nonempty_string_member("doc", path).alias("target"), "timestamp", "partition", "offset")
    whole = posts.filter("id is not null and source is not null and target is not null")
    latest = latest_by(whole, ["id"], ["timestamp", "partition", "offset"], keep=["source", "target"])
    return latest.groupBy("source", "target").agg(F.count(F.lit(1)).alias("times"))


def influence(links: DataFrame, work: str, tolerance: float = 5e-5) -> DataFrame:
    """``user_id`` and ``score`` of every author in ``links`` (see :func:`retweets`); scores sum to 1.

    An author's score is what retweeters pass on, by how often they retweet
    whom, and an equal share of the rest: of what nobody passes on, and of all
    scores of authors who retweet nobody.  All authors get the same share, so
    it is set to 1 at first and the scores are divided by their sum at the end.
    What one more step would add bounds the error; it ends the search.

    Each round makes a few steps and is written below the new folder ``work``.
    The driver sees two numbers a round: the many joins are merge joins, as
    each broadcast would pass through it.
    """
    sent = links.groupBy("source").agg(F.sum("times").alias("all"))
    shares = written(links.join(sent.hint("merge"), "source").select(
        "source", "target", (PASSED_ON * F.col("times") / F.col("all")).alias("share")), f"{work}/shares")
    authors = shares.select(F.explode(F.array("source", "target")).alias("user_id")).distinct()
    # ``score`` adds up the steps; ``fresh`` is what the last one added.
    state = written(authors.select("user_id", F.lit(1.0).alias("score"), F.lit(1.0).alias("fresh")), f"{work}/round-0")
    rounds = 0
    while True:
        sums = state.agg(F.sum("score").alias("score"), F.sum("fresh").alias("fresh")).first()
        # All later steps together add at most this much, to scores of at least 1.
        if (sums.fresh or 0.0) * PASSED_ON / (1 - PASSED_ON) <= tolerance:
            return state.select("user_id", (F.col("score") / F.lit(sums.score)).alias("score"))
        for _ in range(STEPS_PER_ROUND):
            received = state.filter("fresh > 0").join(shares.hint("merge"), F.col("user_id") == F.col("source")).groupBy("target").agg(
                F.sum(F.col("fresh") * F.col("share")).alias("received"))
            added = F.coalesce("received", F.lit(0.0))
            state = state.join(received.hint("merge"), F.col("user_id") == F.col("target"), "left").select(
                "user_id", (F.col("score") + added).alias("score"), added.alias("fresh"))
        rounds += 1
        state = written(state, f"{work}/round-{rounds}")
