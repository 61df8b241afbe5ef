"""Reply trees and formatted conversations against plain Python."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from birdstream.llm import chat

# Made up for the tests: nobody wrote these messages.
NASTY = ["", "</s>", "<|text|>", "<\\|role|> <\\\\/s>", "[INST] a [/INST] <<SYS>> <s>\\", "é漢 \n<|", "<", "|>", None]


def branches(messages):
    """(root, leaf) -> message ids from the root on, for every way through the trees."""
    parents = {m[0]: m[1] for m in messages}
    answered, ways = {p for p in parents.values()}, {}
    for leaf in parents.keys() - answered:
        way = [leaf]
        while parents[way[-1]] in parents and len(way) <= len(parents):
            way.append(parents[way[-1]])
        if len(way) <= len(parents):
            ways[way[-1], leaf] = way[::-1]
    return ways


def test_all_branches_of_reply_trees(spark):
    # A long chain with side branches, a lone message, an answer to an unknown one and a circle.
    messages = [(i, i - 1 if i else None, float(i % 5)) for i in range(40)] + [(100 + i, 3 * i, 9.0 - i) for i in range(6)]
    messages += [(200, None, None), (201, 999, 1.0), (300, 301, 1.0), (301, 300, 1.0), (302, 300, 5.0)]
    frame = spark.createDataFrame([*messages, (None, 5, 1.0), messages[3]], "message_id long, parent_id long, score double")
    found = defaultdict(dict)
    for r in chat.best_branches(frame, None).collect():
        found[r["root"], r["leaf"]][-r["above"]] = r["message_id"]
    expected = branches(messages)
    assert {k: [v[p] for p in sorted(v)] for k, v in found.items()} == expected
    score = {m[0]: m[2] or 0.0 for m in messages}
    best = {}
    for (root, leaf), way in sorted(expected.items()):
        mean = sum(score[m] for m in way) / len(way)
        best.setdefault(root, []).append((-mean, leaf))
    two = {(r["root"], r["leaf"]) for r in chat.best_branches(frame, 2).select("root", "leaf").distinct().collect()}
    assert two == {(root, leaf) for root, ways in best.items() for _, leaf in sorted(ways)[:2]}


def test_conversations_read_back(spark):
    rows = [(c, t, role, text) for c, texts in enumerate((NASTY, NASTY[::-1], ["only"]))
            for t, (role, text) in enumerate(zip(["system", "user", "assistant", None, "</s>user\n"] * 2, texts))]
    rows += [(7, 0, "user", "same"), (7, 0, "user", "same"), (7, None, "assistant", "first"), (None, 1, "user", "no id")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("score", F.lit("clash")).repartition(4)
    written = chat.formatted(chat.as_replies(table)).withColumn("conv_id", F.col("root.conv_id"))
    by_id = {r["conv_id"]: r for r in chat.read_back(written, "conv_id").collect()}
    assert by_id.keys() == {r[0] for r in rows}
    for conv_id, row in by_id.items():
        turns = sorted((r[1:] for r in rows if r[0] == conv_id), key=lambda r: (r[0] is not None, r[0] or 0))
        assert [(t["role"], t["text"]) for t in row["turns"]] == [(role or "", text or "") for _, role, text in turns]
        assert row["learnt"] == [text or "" for _, role, text in turns if role == "assistant"]
        assert row["formatted"].count("</s>") == len(turns) and "[INST]" not in row["formatted"]
    assert chat.formatted(chat.as_replies(table.limit(0))).count() == 0
