"""Toxicity of texts by a linear classifier over character n-grams.

Features are the n-grams that occur in a text's words.  Each is scaled by its
naive Bayes log-count ratio, how much commoner it is among toxic than among
other labelled texts, and logistic regression weighs the scaled features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from birdstream.llm.common import hash_sample, stored
from birdstream.llm.segments import Encoder
from birdstream.llm.words import Words, mixed, pieces, signed, split_words

SIZES = (3, 4, 5, 6)
THRESHOLD_SCORE = 0.7


def grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the character n-grams of some words, their ends marked with a space, and where each word's begin."""
    spaced = [f" {w} " for w in words]
    letters = np.frombuffer("".join(spaced).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, spaced), np.int64, len(spaced))
    word, left = np.repeat(np.arange(len(spaced)), sizes), np.repeat(np.cumsum(sizes), sizes) - np.arange(len(letters))
    keys, owners, found = mixed(letters), [], []
    for k in range(1, max(SIZES)):
        following = np.zeros_like(letters)
        following[:-k] = letters[k:]
        keys = mixed(keys ^ following, k)
        if k + 1 in SIZES:
            whole = left > k
            found.append(keys[whole])
            owners.append(word[whole])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(found)[order], np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(spaced)))])


def distinct_in_texts(items: np.ndarray, offsets: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a text and an item of one of its words, each once; ``offsets`` say where each word's items begin."""
    n_words = max(1, len(words.vocabulary))
    text, code = np.divmod(np.unique(words.texts() * n_words + words.codes), n_words)
    n = np.diff(offsets)[code]
    ends = np.cumsum(n)
    item = items[np.repeat(offsets[code] - ends + n, n) + np.arange(n.sum())]
    text = np.repeat(text, n)
    order = np.lexsort((item, text))
    text, item = text[order], item[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1])
    return text[new], item[new]


def _words(batch: pa.RecordBatch) -> Words:
    return split_words(pc.utf8_lower(batch.column("text")))


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic (``n1``) and other texts (``n0``) of a partition's pieces each n-gram occurs."""
    for batch in pieces(batches, max_bytes=1 << 19):
        words = _words(batch)
        if len(words.codes):
            text, gram = distinct_in_texts(*grams(words.vocabulary.to_pylist()), words)
            distinct, place = np.unique(gram, return_inverse=True)
            n1 = np.bincount(place, np.asarray(batch.column("label"))[text]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(signed(distinct)), pa.array(n1), pa.array(np.bincount(place) - n1)], ["gram", "n1", "n0"])


@dataclass(frozen=True)
class ToxicityModel:
    """N-grams in ascending order of their hashes, their weights (log-count ratio times regression weight) and the intercept."""

    keys: np.ndarray
    weights: np.ndarray
    intercept: float

    @cached_property
    def finder(self) -> Encoder:
        """Finds the numbers of the model's n-grams in words; remembers words it has seen."""
        def find(words: list[str]) -> list[bytes]:
            if not words or not len(self.keys):
                return [b""] * len(words)
            found, offsets = grams(words)
            at = np.minimum(np.searchsorted(self.keys, found), len(self.keys) - 1)
            hit = self.keys[at] == found
            raw, ends = at[hit].astype(np.int32).tobytes(), (4 * np.concatenate([[0], np.cumsum(hit)])[offsets]).tolist()
            return list(map(raw.__getitem__, map(slice, ends, ends[1:])))

        return Encoder(find, max_parts=500_000)

    def present(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a text and the number of an n-gram it holds, each once, in ascending order."""
        numbers, offsets = self.finder.ids(_words(batch))
        pairs = np.unique(np.repeat(np.arange(batch.num_rows), np.diff(offsets)) << 32 | numbers)
        return pairs >> 32, pairs & 0xFFFFFFFF

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """``doc_id`` and ``score`` of every text."""
        for batch in pieces(batches, max_bytes=4 << 20):
            text, number = self.present(batch)
            totals = self.intercept + np.bincount(text, self.weights[number], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(totals, -500, 500))))], ["doc_id", "score"])


def fit_logistic(row: np.ndarray, column: np.ndarray, value: np.ndarray, columns: int, y: np.ndarray, times: np.ndarray,
                 ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights and, last, the intercept of a logistic regression on sparse rows that occur ``times`` times.

    Newton's method; conjugate gradients solve each step, so no dense matrix is built.
    """
    penalty = np.append(np.full(columns, ridge), 1e-6)
    forward = lambda w: np.bincount(row, value * w[column], minlength=len(y)) + w[-1]
    back = lambda r: np.append(np.bincount(column, value * r[row], minlength=columns), r.sum())
    w = np.zeros(columns + 1)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(forward(w), -30, 30)))
        curve = times * p * (1 - p)
        left = -back(times * (p - y)) - penalty * w
        step, way, size = np.zeros_like(w), left.copy(), left @ left
        goal = 1e-6 * size
        for _ in range(200):
            if size <= goal:
                break
            bent = back(curve * forward(way)) + penalty * way
            stride = size / (way @ bent)
            step, left = step + stride * way, left - stride * bent
            size, before = left @ left, size
            way = left + size / before * way
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_labels: int = 12_000, min_texts: int = 4,
                 min_evidence: float = 4.0) -> ToxicityModel:
    """Learn from about ``max_labels`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; others are ignored).  Every
    n-gram in at least ``min_texts`` texts whose log-count ratio is at least
    ``min_evidence`` standard errors from zero becomes a feature.  Where one
    class is missing every text scores the share of toxic labels.
    """
    known = hash_sample(labels.where(F.col("toxic").isin(0, 1)), "doc_id", max_labels).select(
        "doc_id", F.col("toxic").cast("int").alias("label"))
    sample = stored(documents.select("doc_id", "text").join(known, "doc_id").select("text", "label"), "toxicity-sample")
    texts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, other = texts.get(1, 0), texts.get(0, 0)
    if not toxic or not other:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), 30.0 if toxic else -30.0)
    counted = sample.mapInArrow(count_grams, "gram long, n1 long, n0 long").groupBy("gram").agg(
        F.sum("n1").alias("n1"), F.sum("n0").alias("n0")).where(F.col("n1") + F.col("n0") >= min_texts)
    ratio = F.log((F.col("n1") + 1) / (toxic + 2)) - F.log((F.col("n0") + 1) / (other + 2))
    error = F.sqrt(1 / (F.col("n1") + 1) + 1 / (F.col("n0") + 1))
    telling = counted.withColumn("ratio", ratio).where(F.abs("ratio") >= min_evidence * error).select("gram", "ratio").toArrow()
    keys = np.asarray(telling["gram"]).view(np.uint64)
    order = np.argsort(keys)
    keys, ratios = keys[order], np.asarray(telling["ratio"])[order]
    finder = ToxicityModel(keys, ratios, 0.0)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, max_bytes=1 << 20):
            text, number = finder.present(batch)
            ends = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.ListArray.from_arrays(
                pa.array(ends), pa.array(number.astype(np.int32)))], ["label", "grams"])

    rows = sample.mapInArrow(features, "label int, grams array<int>").groupBy("label", "grams").count().toArrow()
    lists = rows["grams"].combine_chunks()
    numbers, owner = np.asarray(pc.list_flatten(lists)), np.repeat(np.arange(len(lists)), np.asarray(pc.list_value_length(lists)))
    w = fit_logistic(owner, numbers, ratios[numbers], len(keys), np.asarray(rows["label"], dtype=float), np.asarray(rows["count"], dtype=float))
    return ToxicityModel(keys, w[:-1] * ratios, float(w[-1]))


def toxicity_scores(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` (0 to 1, higher is more toxic) and ``predicted`` (1 from 0.7).

    Only the whole text decides a score.  Null and empty texts have no n-grams;
    repeated rows score alike; an empty table gives no rows.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = documents.select("doc_id", "text").mapInArrow(model.score, f"doc_id {kind}, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD_SCORE).cast("int"))
