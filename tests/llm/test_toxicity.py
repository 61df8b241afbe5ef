"""Character n-grams of texts against plain Python."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa

from birdstream.llm import toxicity


def plain_grams(text):
    """Distinct n-grams of a text's words."""
    return {f" {w} "[i:i + n] for w in (text or "").lower().split() for n in toxicity.SIZES for i in range(len(w) + 3 - n)}


def test_counts_equal_plain_python():
    # Made up for the test.
    texts = ["One two ONE", None, "", "two three é漢", "a", "two two two " * 50]
    labels = [1, 0, 1, 0, 0, 1]
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string()), "label": pa.array(labels, pa.int32())})
    found = Counter()
    for counts in toxicity.count_grams(iter([batch.slice(0, 3), batch.slice(3)])):
        for row in counts.to_pylist():
            found[row["n1"], row["n0"], row["gram"]] += 1
    toxic, other = Counter(), Counter()
    for text, label in zip(texts, labels):
        (toxic if label else other).update(plain_grams(text))
    total = Counter()
    for n1, n0, gram in found:
        total[gram] += n1 + n0
    assert sorted(total.values()) == sorted((toxic + other).values())


def test_a_text_scores_each_of_its_grams_once():
    wanted = sorted(int(k) for k in toxicity.grams(["gro"])[0][:2])
    model = toxicity.ToxicityModel(np.array(wanted, np.uint64), np.array([1.0, 2.0]), -1.0)
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3], "text": ["gro gro grob gros", "none", None]})
    scores = next(model.score(iter([batch]))).column("score").to_pylist()
    assert np.allclose(scores, [1 / (1 + np.exp(-2.0)), 1 / (1 + np.exp(1.0)), 1 / (1 + np.exp(1.0))])
