"""Conversations from reply trees, formatted as one text each with a mask for training.

Messages answer one another and form trees.  Every way from a root to a message
that nobody answered is a conversation.  Self-joins that double their reach find
each message's root and the score of the way there; the best branches of a tree
are then followed upwards, again by doubling.

In the formatted text control strings mark the turns.  Where a message holds
one itself, a backslash after its first character makes it harmless.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from birdstream.llm.common import stored

ROLE, TEXT, END = "<|role|>", "<|text|>", "</s>"
# What a message may not hold as it is: the marks above, and turn marks of common chat templates.
CONTROL = r"(?:\||/?s>|/?INST\]|</?SYS>>)"
TURNS = "turns array<struct<role:string,text:string>>"


def escaped(text: Column) -> Column:
    """A message without control strings; :func:`unescaped` gives it back.  Null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), rf"([<\[])(\\*{CONTROL})", r"$1\\$2")


def unescaped(text: str) -> str:
    """The message that :func:`escaped` was given."""
    return re.sub(rf"([<\[])\\(\\*{CONTROL})", r"\1\2", text)


def as_replies(conversations: DataFrame) -> DataFrame:
    """Plain conversations (``conv_id``, ``turn``, ``role``, ``text``) as messages that answer the one before.

    Turns ascend, nulls first; rows that share a turn follow each other by role
    and text.  All rows count, repeated ones too.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    message = lambda n: F.struct(F.col("conv_id"), n.alias("place"))
    return conversations.select("conv_id", "turn", "role", "text").withColumn("place", place).select(
        message(F.col("place")).alias("message_id"), F.when(F.col("place") > 1, message(F.col("place") - 1)).alias("parent_id"),
        F.lit(0.0).alias("score"), "role", "text")


def _reach(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """What is known of every message once its root is found, and the links of each round.

    Link k leads from a message to the one 2^k above it (``up``).  ``total`` and
    ``n`` sum up the scores on the way to the root.
    """
    nodes = messages.where("message_id is not null").groupBy("message_id").agg(
        F.max("parent_id").alias("parent_id"), F.max("score").alias("score"))
    nodes = stored(nodes, "reply-nodes")
    parents = nodes.select(F.col("message_id").alias("up"))
    now = stored(nodes.join(parents, F.col("parent_id") == F.col("up"), "left").select(
        F.col("message_id").alias("node"), "up", F.coalesce("score", F.lit(0.0)).alias("total"), F.lit(1).cast("long").alias("n"),
        F.col("message_id").alias("root")), "reply-links")
    finished, links, open_ways = now.where("up is null"), [], now.where("up is not null")
    most = nodes.count()
    while 1 << len(links) <= most and open_ways.take(1):
        links.append(open_ways.select("node", "up"))
        above = finished.union(open_ways).select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"),
                                                 F.col("n").alias("further"), F.col("root").alias("top"))
        now = stored(open_ways.join(above, "up").select(
            "node", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"), (F.col("n") + F.col("further")).alias("n"),
            F.col("top").alias("root")), "reply-links")
        finished, open_ways = finished.union(now.where("up is null")), now.where("up is not null")
    return finished, links


def best_branches(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """Messages on the best ways through their trees: ``root``, ``leaf``, ``branch_score``, ``above`` and ``message_id``.

    ``messages`` has ``message_id``, ``parent_id`` and ``score``.  A way ends at
    a message without answers, and its score is the mean of its messages'
    (null: 0); of equal ones the smaller last message comes first.  ``branches``
    are kept for each tree, all for None.  ``above`` counts the steps up from the
    leaf.  A message whose parent is null or unknown is a root.  Rows without an
    id, and messages that answer each other in a circle, belong to no tree.
    """
    finished, links = _reach(messages)
    answered = links[0].select(F.col("up").alias("node")).distinct() if links else finished.select("node").limit(0)
    leaves = finished.join(answered, "node", "left_anti").select("root", F.col("node").alias("leaf"), (F.col("total") / F.col("n")).alias("branch_score"), "n")
    if branches is not None:
        rank = F.row_number().over(Window.partitionBy("root").orderBy(F.desc("branch_score"), "leaf"))
        leaves = leaves.withColumn("rank", rank).where(F.col("rank") <= branches).drop("rank")
    leaves = stored(leaves.withColumn("above", F.lit(0)).withColumn("message_id", F.col("leaf")), "reply-leaves")
    ways = leaves.limit(0)
    for k, link in reversed(list(enumerate(links))):
        # A way joins in at the longest step it can take, so rounds carry few rows but the last ones.
        ways = ways.union(leaves.where((F.col("n") > 1 << k) & (F.col("n") <= 2 << k)))
        step = link.select(F.col("node").alias("message_id"), "up")
        both = F.array(F.struct(F.col("above"), F.col("message_id")),
                       F.struct((F.col("above") + (1 << k)).alias("above"), F.col("up").alias("message_id")))
        ways = ways.join(step, "message_id", "left").select(
            "root", "leaf", "branch_score", "n", F.inline(F.filter(both, lambda m: m["message_id"].isNotNull())))
    ways = ways.union(leaves.where("n = 1")).drop("n")
    return ways


def formatted(messages: DataFrame, branches: int | None = 1, learnt: str = "assistant") -> DataFrame:
    """One row per chosen branch: ``root``, ``leaf``, ``branch_score``, ``formatted`` and ``loss_mask``.

    See :func:`best_branches` for the choice.  ``messages`` also has ``role``
    and ``text``.  ``loss_mask`` lists where the texts of the role ``learnt``
    stand in ``formatted`` (code points, end exclusive).  Of rows with one id
    the greatest by role and text counts.  An empty table gives no rows.
    """
    said = best_branches(messages, branches).join(messages.select("message_id", "role", "text"), "message_id").repartition("leaf")
    said = said.groupBy("leaf", "above", "root", "branch_score").agg(F.max(F.struct("role", "text")).alias("m"))
    head, text = F.concat(F.lit(ROLE), escaped(F.col("m.role")), F.lit(TEXT)), escaped(F.col("m.text"))
    turns = said.select("root", "leaf", "branch_score", "above", F.coalesce(F.col("m.role") == learnt, F.lit(False)).alias("learnt"),
                        F.length(head).alias("start"), F.length(text).alias("size"), F.concat(head, text, F.lit(END)).alias("turn"))
    so_far = Window.partitionBy("leaf").orderBy(F.desc("above")).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(so_far), F.lit(0)) + F.col("start")
    placed = turns.withColumn("start", start).groupBy("leaf", "root", "branch_score").agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("above")).alias("place"), "turn", "learnt", "start", (F.col("start") + F.col("size")).alias("end")))).alias("turns"))
    mask = F.transform(F.filter("turns", lambda t: t["learnt"]), lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end")))
    return placed.select("root", "leaf", "branch_score", F.array_join("turns.turn", "").alias("formatted"), mask.alias("loss_mask"))


def parsed(text: str) -> list[dict[str, str]]:
    """The turns of a formatted conversation, as they were before it was formatted."""
    turns = (turn.removeprefix(ROLE).split(TEXT) for turn in text.split(END)[:-1])
    return [{"role": unescaped(role), "text": unescaped(said)} for role, said in turns]


def read_back(conversations: DataFrame, key: str) -> DataFrame:
    """``key``, ``formatted``, its ``turns`` and the texts under its mask (``learnt``), read from ``formatted`` alone."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            texts, masks = batch.column("formatted").to_pylist(), batch.column("loss_mask").to_pylist()
            learnt = [[unescaped(t[m["start"]:m["end"]]) for m in mask] for t, mask in zip(texts, masks)]
            yield pa.RecordBatch.from_arrays([batch.column(key), batch.column("formatted"), pa.array(map(parsed, texts), turns),
                                              pa.array(learnt, pa.list_(pa.string()))], [key, "formatted", "turns", "learnt"])

    kind = conversations.schema[key].dataType.simpleString()
    return conversations.select(key, "formatted", "loss_mask").mapInArrow(
        read, f"{key} {kind}, formatted string, {TURNS}, learnt array<string>")
