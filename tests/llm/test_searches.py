"""Searches that must find everything: secrets beside known forms, benchmark items against brute force, clashing columns."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from birdstream.llm import decontamination, secret_scan, url_lists

# Made up for the test: no real credentials.
KEY = "q7Zp0xLm3VtR9sKw2YbN8dFhQ4jUc6Ge"
ACCESS = "AKIA" + "Q7" * 8


def test_random_strings_beside_known_forms(spark):
    # A model that takes every pair of characters for random.
    model = secret_scan.RandomnessModel((5.0,) * secret_scan.CHARS ** 2)
    texts = [f"id {ACCESS}/{KEY} end", f"{KEY}/{ACCESS}/{KEY}", f"{ACCESS}/short", f"é {KEY}", "f" * 24 + "_" + KEY + "_" + "0" * 24]
    rows = secret_scan.with_secret_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    found = {r["doc_id"]: [r["text"][s["start"]:s["end"]] for s in r["secret_spans"] if s["kind"] == "random"] for r in rows}
    assert found == {0: [f"/{KEY}"], 1: [f"{KEY}/", f"/{KEY}"], 2: [], 3: [KEY], 4: [f"_{KEY}_"]}


def test_columns_with_clashing_names_are_kept(spark):
    documents = spark.createDataFrame([(1, f"password = {KEY}", "a", "b", "c")], "doc_id long, text string, base_spans string, secret_spans string, row string")
    row = secret_scan.redacted(documents).first()
    assert row.asDict() == {"doc_id": 1, "text": "[secret]", "base_spans": "a", "secret_spans": "b", "row": "c"}
    entries = spark.createDataFrame([("example.com", "block")], "entry string, action string").withColumn("listed_at", F.lit("2026-01-01").cast("timestamp"))
    captures = spark.createDataFrame([("http://example.com/", "x", "y")], "url string, _url string, _at string").withColumn(
        "fetched_at", F.lit("2026-01-02").cast("timestamp"))
    judged = url_lists.list_verdicts(captures, entries).first()
    assert (judged["_url"], judged["_at"], judged["list_entry"], judged["blocked"]) == ("x", "y", "example.com", True)


def plain_shingles(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_benchmark_items_equal_brute_force(spark):
    # Made up for the test: items share an opening, and documents hold all, most or a part of some.
    draw = random.Random(4)
    word = lambda: f"w{draw.randrange(2_000)}"
    opening = [word() for _ in range(12)]
    items = [(i, " ".join((opening if i % 2 else []) + [word() for _ in range(draw.choice([3, 9, 30, 70]))])) for i in range(60)]
    documents = []
    for i in range(300):
        kept = items[draw.randrange(60)][1].split()
        del kept[:draw.choice([0, 0, 2, len(kept) // 5, len(kept) // 2])]
        documents.append((i, " ".join([word() for _ in range(20)] + (opening if i % 3 else []) + kept + [word() for _ in range(20)])))
    wanted = {i: plain_shingles(text) for i, text in items}
    expected = {(d, i) for d, text in documents for i, shingles in wanted.items() if len(plain_shingles(text) & shingles) >= 0.8 * len(shingles) - 1e-9}
    frames = [spark.createDataFrame(rows, schema) for rows, schema in ((documents, "doc_id long, text string"), (items, "item_id long, text string"))]
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.contained_items(*frames).collect()} == expected and len(expected) > 50
