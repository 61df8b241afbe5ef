"""A manifest of a dataset as a Merkle tree: digests that prove which rows belong to it.

Every row is a leaf.  The leaves of a group ascend by row id, and runs of
neighbouring nodes become one node of the next level until one is left.  The
groups' roots are joined in the same way.

Nodes lie in aligned blocks of a fixed number of leaves.  A block keeps each of
its levels as one string of hexadecimal digests, so a parent is the digest of a
substring of fixed width, and the substrings beside a node in its run are its
siblings.  The roots of the blocks are the leaves of the next round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from birdstream.llm.common import stored

WIDTH = 64
PROOF = "array<struct<before:string,after:string>>"


def row_digest(*values: Column) -> Column:
    """Digest of some values in order: ``-`` for a null, else the length in UTF-8 bytes, a colon and the value."""
    spelled = [F.coalesce(F.concat(F.octet_length(v.cast("string")), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return F.sha2(F.concat(*spelled), 256)


def _part(level: Column, first: Column, count) -> Column:
    """``count`` digests of a level from number ``first`` on; fewer at its end."""
    return F.substring(level, first.cast("int") * WIDTH + 1, F.greatest(count, F.lit(0)).cast("int") * WIDTH)


def _levels(leaves: Column, last: Column, run: int, height: int) -> Column:
    """All levels of a block as an array, from its leaves up.

    The ``last`` block of a lone one ends at its root; others have ``height``
    levels above the leaves, so that all roots of a group stand equally high.
    """
    def following(levels: Column) -> Column:
        top = F.element_at(levels, -1)
        parents = F.transform(F.sequence(F.lit(0), F.ceil(F.length(top) / (run * WIDTH)).cast("int") - 1),
                              lambda i: F.sha2(_part(top, i * run, F.lit(run)), 256))
        return F.when(last & (F.length(top) == WIDTH), levels).otherwise(
            F.concat(levels, F.array(F.array_join(parents, "").cast("binary"))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(height)), F.array(leaves.cast("binary")), lambda levels, _: following(levels))


def _siblings(levels: Column, place: Column, run: int) -> Column:
    """What stands before and after a leaf's ancestor in its run, for each level but the top."""
    def beside(level: Column, height: Column) -> Column:
        at = F.floor(place / F.pow(F.lit(run), height)).cast("int")
        inside = at % run
        return F.struct(_part(level, at - inside, inside).cast("string").alias("before"),
                        _part(level, at + 1, run - 1 - inside).cast("string").alias("after"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), beside).cast(PROOF)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``position``, counted from 0 within each ``grp`` in ascending ``order``, and ``n``, the group's rows.

    Rows are sorted over all tasks, so the size of a group does not matter.
    """
    local = F.monotonically_increasing_id()
    placed = stored(rows.repartitionByRange("grp", *order).sortWithinPartitions("grp", *order).withColumn("at", local), "merkle-leaves")
    stretch = F.shiftright("at", 33)
    counts = placed.groupBy("grp", stretch.alias("stretch")).agg(F.count("*").alias("held"), F.min("at").alias("first"))
    group = Window.partitionBy("grp")
    starts = counts.select("grp", "stretch", (F.sum("held").over(group.orderBy("stretch")) - F.col("held") - F.col("first")).alias("shift"),
                           F.sum("held").over(group).alias("n"))
    return placed.withColumn("stretch", stretch).join(starts, ["grp", "stretch"]).withColumn(
        "position", F.col("at") + F.col("shift")).drop("at", "shift", "stretch")


def _climb(nodes: DataFrame, most: int, run: int, height: int, joined: bool) -> DataFrame:
    """Add ``root``, ``group_root`` and ``proof`` to nodes with ``grp``, ``n``, ``position``, ``node`` and ``item``.

    ``most`` is the number of nodes in the largest group; ``joined`` says that
    the groups have been joined already.
    """
    if most <= 1 and joined:
        return nodes.select("grp", "position", "item", F.col("node").alias("root"), F.lit(None).cast("string").alias("group_root"),
                            F.array().cast(PROOF).alias("proof"))
    if most <= 1:
        tops = numbered(nodes.select(F.lit("").alias("grp"), F.col("grp").alias("name"), "node", "item"), ["name"])
        groups = tops.select("grp", "n", "position", "node", F.struct("name", "item", "node").alias("item"))
        above = _climb(groups, groups.count(), run, height, True)
        return above.select(F.col("item.name").alias("grp"), F.lit(0).cast("long").alias("position"), F.col("item.item").alias("item"),
                            "root", F.col("item.node").alias("group_root"), "proof")
    size = run ** height
    child = F.struct("position", "node", "item").alias("child")
    blocks = nodes.groupBy("grp", F.floor(F.col("position") / size).alias("block"), "n").agg(
        F.sort_array(F.collect_list(child)).alias("children"))
    leaves = F.array_join(F.col("children.node"), "")
    blocks = stored(blocks.select("grp", "block", "n", "children", _levels(leaves, F.col("n") <= size, run, height).alias("levels")),
                    "merkle-blocks")
    tops = blocks.select("grp", F.ceil(F.col("n") / size).alias("n"), F.col("block").alias("position"),
                         F.element_at("levels", -1).cast("string").alias("node"), F.lit(0).alias("item"))
    above = _climb(tops, -(-most // size), run, height, joined).select(
        "grp", F.col("position").alias("block"), "root", "group_root", F.col("proof").alias("upper"))
    each = blocks.join(above, ["grp", "block"]).select("grp", "root", "group_root", "upper", "levels", F.explode("children").alias("child"))
    return each.select("grp", F.col("child.position").alias("position"), F.col("child.item").alias("item"), "root", "group_root",
                       F.concat(_siblings(F.col("levels"), F.col("child.position") % size, run), "upper").alias("proof"))


def manifest(rows: DataFrame, leaf: Column, group: str = "lang", key: str = "doc_id", run: int = 2, height: int = 8) -> DataFrame:
    """All rows and columns with their place in the tree: ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``leaf`` is the digest of a row, see :func:`row_digest`.  The rows of each
    ``group`` (a null is one, and the first) ascend by ``key``, nulls first,
    rows that share a key by their digest.  ``proof`` holds for every level up
    to the root what stands before and after the row's ancestor in its run.
    Columns with these four names are replaced.  An empty table gives no rows.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    kept = [c for c in rows.columns if c not in ("leaf", "subroot", "root", "proof")]
    item = F.struct(*[F.col(f"`{c}`") for c in kept], F.col("_leaf").alias("leaf"))
    leaves = rows.withColumn("_leaf", leaf).select(name.alias("grp"), F.col(key).alias("key"), F.col("_leaf").alias("node"), item.alias("item"))
    nodes = numbered(leaves, ["key", "node"])
    most = nodes.agg(F.max("n")).first()[0] or 0
    placed = _climb(nodes.drop("key"), most, run, height, False)
    return placed.select("item.*", F.col("group_root").alias("subroot"), "root", "proof")


def siblings(proof: Column) -> Column:
    """All digests of a proof as one string, level by level."""
    return F.array_join(F.transform(proof, lambda p: F.concat(p["before"], p["after"])), "")


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and a proof lead to: the dataset's own if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda node, p: F.sha2(F.concat(p["before"], node, p["after"]), 256))
