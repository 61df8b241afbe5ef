"""Quality ranking of texts, learnt from preferences between pairs (Bradley-Terry).

A text's strength is a weighted sum of features of its text.  The chance that
one text is preferred to another is the logistic function of the difference of
their strengths, so the weights come from logistic regression on feature
differences.  A quantile of the strengths of all documents is the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from birdstream.llm import rules
from birdstream.llm.common import hash_sample, stored

THRESHOLD_SCORE = 0.7
LEVELS = [k / 400 for k in range(1, 400)]


def features() -> dict[str, Column]:
    """Features of a text, from its counts (see :func:`birdstream.llm.rules.with_text_counts`)."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    return {
        "symbols": F.least(F.col("n_symbols") / words, F.lit(1.0)),
        "shouts": F.least(F.col("n_shouts") / words, F.lit(1.0)),
        "capitals": F.col("n_capitals") / chars,
        "repeats": F.col("n_repeat_words") / words,
        "duplicate_lines": F.col("n_dup_lines") / F.col("n_lines"),
        "word_length": F.least(F.col("word_chars") / words, F.lit(20.0)) / 20,
        "length": F.log1p("n_words") / 10,
    }


def fit_preferences(x: np.ndarray, preferred: np.ndarray, partners: int = 8, ridge: float = 1e-3,
                    steps: int = 30) -> np.ndarray:
    """Weights that make rows marked in ``preferred`` beat the others.

    Every row of the smaller class meets ``partners`` rows of the other, and
    each row of the larger class meets at least one.  Newton's method on the
    logistic loss of the feature differences; all zero where one class is missing.
    """
    good, bad = x[preferred], x[~preferred]
    if not len(good) or not len(bad):
        return np.zeros(x.shape[1])
    n = max(len(good), len(bad), partners * min(len(good), len(bad)))
    rng = np.random.default_rng(0)
    pair = lambda rows: rows[rng.permutation(np.arange(n) % len(rows))]
    diff = pair(good) - pair(bad)
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(diff @ w, -30, 30)))
        gradient = diff.T @ (p - 1) / n + ridge * w
        hessian = (diff * (p * (1 - p))[:, None]).T @ diff / n + ridge * np.eye(len(w))
        w -= np.linalg.solve(hessian, gradient)
    return w


@dataclass(frozen=True)
class Ranker:
    """Feature weights, and the strength at the chosen quantile of all documents."""

    weights: tuple[float, ...]
    threshold: float
    spread: float

    def strength(self) -> Column:
        return sum((F.lit(w) * f for w, f in zip(self.weights, features().values())), F.lit(0.0))

    def score(self) -> Column:
        """Strength on a scale from 0 to 1 that puts the threshold at 0.7."""
        at = float(np.log(THRESHOLD_SCORE / (1 - THRESHOLD_SCORE)))
        return 1 / (1 + F.exp(-((self.strength() - self.threshold) / self.spread + at)))


def best_level(cuts: np.ndarray, strengths: np.ndarray, preferred: np.ndarray) -> float:
    """The cut that separates the labelled rows with fewest errors; the middle one of equals."""
    errors = np.array([np.sum((strengths >= cut) != preferred) for cut in cuts])
    best = np.flatnonzero(errors == errors.min())
    return float(cuts[best[len(best) // 2]])


def fit_ranker(counts: DataFrame, labels: DataFrame, max_labels: int = 20_000) -> Ranker:
    """Learn a :class:`Ranker` from labelled documents.

    ``counts`` has the text counts of all documents, ``labels`` their
    ``doc_id`` and ``quality`` (1 preferred, 0 not; others are ignored).  The
    weights are fitted on about ``max_labels`` labelled rows, chosen by a hash
    of their id.  The threshold is a quantile of the strengths of all
    documents: the one that best separates the labelled rows.  Without labels
    of both classes every text scores the same and passes.
    """
    known = hash_sample(labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality"), "doc_id", max_labels)
    rows = counts.join(known, "doc_id").select(F.col("quality").alias("label"), *features().values()).collect()
    preferred = np.array([r[0] == 1 for r in rows], dtype=bool)
    x = np.array([r[1:] for r in rows], dtype=float).reshape(len(rows), len(features()))
    weights = fit_preferences(x, preferred)
    if not weights.any():
        return Ranker(tuple(weights.tolist()), 0.0, 1.0)
    ranker = Ranker(tuple(weights.tolist()), 0.0, 1.0)
    cuts = counts.select(F.percentile_approx(ranker.strength(), LEVELS, 20_000)).first()[0]
    return Ranker(ranker.weights, best_level(np.array(cuts), x @ weights, preferred), 1.0)


def scored_documents(documents: DataFrame, labels: DataFrame, max_labels: int = 20_000) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.7).

    Only the text decides a score.  Null and empty texts are scored as texts
    without words; repeated rows are scored alike; an empty table gives no rows.
    """
    counts = stored(rules.with_text_counts(documents), "ranking-counts")
    ranker = fit_ranker(counts, labels, max_labels)
    return counts.select("doc_id", ranker.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD_SCORE).cast("int"))


def preferred_documents(documents: DataFrame, labels: DataFrame, max_labels: int = 20_000) -> DataFrame:
    """The documents that reach the threshold of :func:`scored_documents`, with all their columns.

    Each row is judged by its own text, so rows without an id and repeated rows
    need no special care.
    """
    whole = documents.select(F.struct("*").alias("document"), "text")
    counted = stored(rules.with_text_counts(whole, "document"), "ranking-counts")
    ranker = fit_ranker(counted.withColumn("doc_id", F.col("document.doc_id")), labels, max_labels)
    return counted.where(ranker.score() >= THRESHOLD_SCORE).select("document.*")
