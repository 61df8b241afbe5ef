"""Matching texts against long lists of tracked terms."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from birdstream.operators.terms import matched_term_names
from compare import assert_same_rows, rows_of


def test_every_term_is_found_and_no_other(spark):
    # Made up for the test: terms of one to three words out of a small stock, so that many share words.
    draw = random.Random(5)
    stock = [f"w{i}" for i in range(300)] + ["é", "漢字", "a_b"]
    names = sorted({" ".join(draw.sample(stock, draw.randint(1, 3))) for _ in range(5_000)})
    texts = [draw.choices(stock, k=draw.randint(0, 30)) for _ in range(200)] + [[], ["none"]]
    frame = spark.createDataFrame(list(enumerate(texts)), "n INT, tokens ARRAY<STRING>")
    found = frame.select("n", matched_term_names(F.col("tokens"), names).alias("terms"))
    expected = [(n, [name for name in names if set(name.split(" ")) <= set(text)]) for n, text in enumerate(texts)]
    assert_same_rows(rows_of(found), expected, "terms")
