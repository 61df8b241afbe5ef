"""The Merkle manifest against a plain tree built in Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from birdstream.llm import merkle


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves, run):
    """The root, and for each leaf what stands before and after its ancestors."""
    proofs, held = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(i, min(i + run, len(leaves))) for i in range(0, len(leaves), run)]
        for r in runs:
            for j in r:
                for i in held[j]:
                    proofs[i].append(("".join(leaves[r.start:j]), "".join(leaves[j + 1:r.stop])))
        leaves, held = [digest(*leaves[r.start:r.stop]) for r in runs], [sum((held[j] for j in r), []) for r in runs]
    return leaves[0], proofs


def expected(rows, run):
    """(id, leaf, subroot, root, proof) of rows (id, lang, text), in the order of the tree."""
    groups = {}
    for doc_id, lang, text in rows:
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, leaf(doc_id, lang, text)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([d for _, _, d in sorted(groups[g])], run) for g in names]
    root, above = tree([t[0] for t in trees], run)
    return sorted((known and doc_id, d, t[0], root, below + up) for g, t, up in zip(names, trees, above)
                  for (known, doc_id, d), below in zip(sorted(groups[g]), t[1]))


# Made up for the test: groups of one row, of exactly one block, of several blocks with a lone last node, and odd values.
ROWS = ([(i, "en", f"text {i}") for i in range(33)] + [(100 + i, "de", "é" * i) for i in range(8)] + [(200, "", None)]
        + [(300 + i, None, "漢") for i in range(3)] + [(7, "en", "again"), (7, "en", "again"), (None, "en", "no id"), (400, "EN", "")])


@pytest.mark.parametrize("run, height", [(2, 3), (2, 8), (3, 2)])
def test_roots_and_proofs_equal_a_plain_tree(spark, run, height):
    rows = spark.createDataFrame(ROWS, "doc_id long, lang string, text string").withColumn("root", F.lit("clash")).repartition(5)
    listed = merkle.manifest(rows, merkle.row_digest(F.col("doc_id"), F.col("lang"), F.col("text")), run=run, height=height)
    assert sorted(listed.columns) == sorted(["doc_id", "lang", "text", "leaf", "subroot", "root", "proof"])
    checked = listed.withColumn("folded", merkle.folded_root(F.col("leaf"), F.col("proof"))).collect()
    found = sorted((r["doc_id"] if r["doc_id"] is not None else False, r["leaf"], r["subroot"], r["root"],
                    [(p["before"], p["after"]) for p in r["proof"]]) for r in checked)
    assert found == expected(ROWS, run)
    assert all(r["folded"] == r["root"] for r in checked)


def test_a_changed_row_leads_to_another_root(spark):
    rows = spark.createDataFrame([(i, "en", i) for i in range(20)], "doc_id long, lang string, n long")
    listed = merkle.manifest(rows, merkle.row_digest(F.col("doc_id"), F.col("n")), height=2)
    changed = merkle.row_digest(F.col("doc_id"), F.col("n") + (F.col("doc_id") == 3).cast("int"))
    verdicts = listed.select("doc_id", (merkle.folded_root(changed, F.col("proof")) == F.col("root")).alias("same")).collect()
    assert [r["doc_id"] for r in verdicts if not r["same"]] == [3]


def test_small_tables(spark):
    rows = spark.createDataFrame([(1, "en")], "doc_id long, lang string")
    only = merkle.manifest(rows, merkle.row_digest(F.col("doc_id"))).first()
    assert only["leaf"] == only["subroot"] == only["root"] == digest("1:1") and only["proof"] == []
    assert merkle.manifest(rows.limit(0), merkle.row_digest(F.col("doc_id"))).count() == 0
