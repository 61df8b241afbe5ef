"""Connected components of a graph, in a number of rounds that grows with the logarithm of its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birdstream.llm.common import join_in_parts, part_of, parts_held, stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node around it."""
    both = edges.union(edges.select("low", "high").toDF("high", "low")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"), parts_held(part_of("other")).alias("parts"))
    return join_in_parts(both, least, "node", part_of("other")).where("other > node").select(
        F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"), parts_held(part_of("low")).alias("parts"))
    return join_in_parts(edges, least, "high", part_of("low")).select(F.explode(F.array(
        F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")),
    )).alias("e")).select("e.*").where("high > low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (``a``, ``b``) that has a smaller one: ``node``, ``root``.

    Edges to a node itself, repeated edges and edges with a null are harmless.
    Every round is written to the shared folder, so the plan stays short and a
    lost executor costs one round at most.  The driver sees two numbers a round.
    A node with very many neighbours is spread over tasks.
    """
    state = lambda df: df.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
    current = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(),
                     "components")
    before, now = None, state(current)
    while now != before:
        current = stored(_small_star(_large_star(current)), "components")
        before, now = now, state(current)
    return current.select(F.col("high").alias("node"), F.col("low").alias("root"))
