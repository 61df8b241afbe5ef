"""Weak supervision for text quality: voting rules weighed by how reliable they prove.

Each rule looks at one measure of a text and votes for good, for bad, or
abstains.  Texts are bad in different ways, and most rules see only one of
them, so there is one class of bad texts for each rule beside the good ones.
Expectation-maximisation estimates, without labels, how large each class is and
how often each rule's vote is good in it; a text's votes then give the
probability that it is good.  Abstaining says nothing either way.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from birdstream.llm import textstats
from birdstream.llm.common import let, stored

BAD, ABSTAIN, GOOD = -1, 0, 1


@dataclass(frozen=True)
class Rule:
    """Votes good up to ``good_max`` of a measure, bad from ``bad_min``, and abstains between."""

    measure: str
    good_max: float
    bad_min: float

    def vote(self) -> Column:
        value = F.col(self.measure)
        return F.when(value >= self.bad_min, BAD).when(value <= self.good_max, GOOD).otherwise(ABSTAIN)


RULES = (
    Rule("symbol_ratio", 0.05, 0.2),        # symbols to words
    Rule("shouting_ratio", 0.05, 0.25),     # exclamation marks to words
    Rule("capital_ratio", 0.15, 0.4),       # capital letters to characters in words
    Rule("repeat_ratio", 0.1, 0.3),         # words in repeated windows to words
    Rule("duplicate_line_ratio", 0.2, 0.5),
    Rule("word_length_gap", 3.0, 6.0),      # mean word length, away from six characters
)


def with_text_counts(documents: DataFrame, carried: str = "doc_id") -> DataFrame:
    """``carried`` beside ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and helper counts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = textstats.words_of(text)
    per_text = words_and_repeats(words)
    return documents.select(
        carried, per_text.alias("_words"),
        textstats.characters(text, r"[^\x20\x09-\x0D]").alias("word_chars"),
        textstats.characters(text, "[" + textstats.SYMBOLS + "]").alias("n_symbols"),
        textstats.duplicate_lines(text).alias("n_dup_lines"),
        textstats.characters(text, "!").alias("n_shouts"),
        textstats.characters(text, r"\p{Lu}").alias("n_capitals"),
        F.size(F.split(text, "\n")).cast("long").alias("n_lines"),
    ).select(carried, "_words.n_words", "word_chars", "n_symbols", "n_dup_lines", "_words.n_repeat_words",
             "n_shouts", "n_capitals", "n_lines")


def words_and_repeats(words: Column) -> Column:
    """Number of words and of repeated words, from one split of the text."""
    return let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                         textstats.repeated_words(w).alias("n_repeat_words")))


def with_votes(counts: DataFrame) -> DataFrame:
    """Add ``votes``, one value for each of :data:`RULES`."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    measured = counts.withColumns({
        "symbol_ratio": F.col("n_symbols") / words,
        "shouting_ratio": F.col("n_shouts") / words,
        "capital_ratio": F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1)),
        "repeat_ratio": F.col("n_repeat_words") / words,
        "duplicate_line_ratio": F.col("n_dup_lines") / F.col("n_lines"),
        "word_length_gap": F.abs(F.col("word_chars") / words - 6),
    })
    return measured.withColumn("votes", F.array(*[rule.vote() for rule in RULES])).drop(*[r.measure for r in RULES])


@dataclass(frozen=True)
class LabelModel:
    """Share of each class, the good one first, and per class and rule the chance that a vote is good."""

    shares: tuple[float, ...]
    good_votes: tuple[tuple[float, ...], ...]

    def posterior(self, votes: tuple[int, ...]) -> list[float]:
        """Probability of each class for a text with these votes."""
        weights = [share * math.prod({GOOD: p, BAD: 1 - p, ABSTAIN: 1.0}[v] for p, v in zip(chances, votes))
                   for share, chances in zip(self.shares, self.good_votes)]
        return [w / sum(weights) for w in weights]

    def probability(self) -> Column:
        """Posterior probability of a good text, from its ``votes`` column."""
        def weight(share: float, chances: tuple[float, ...]) -> Column:
            product = F.lit(share)
            for k, p in enumerate(chances):
                vote = F.col("votes")[k]
                product = product * F.when(vote == GOOD, p).when(vote == BAD, 1 - p).otherwise(1.0)
            return product

        weights = [weight(share, chances) for share, chances in zip(self.shares, self.good_votes)]
        return weights[0] / sum(weights[1:], weights[0])


def fit_label_model(patterns: dict[tuple[int, ...], int], rounds: int = 50, prior: float = 20.0,
                    max_false_alarms: float = 0.01) -> LabelModel:
    """Estimate the label model from how many texts show each combination of votes.

    The starting belief, worth ``prior`` texts for each class, is that rules
    vote good on good texts and that rule k votes bad on the k-th class of bad
    texts; it is the answer where there are no texts.  At most
    ``max_false_alarms`` of a rule's votes on good texts may be bad, so a
    common fault is never taken for a trait of good texts.
    """
    groups = range(len(RULES) + 1)
    belief = [[0.99 if g == 0 else 0.1 if k == g - 1 else 0.7 for k in range(len(RULES))] for g in groups]
    model = LabelModel((0.8, *[0.2 / len(RULES)] * len(RULES)), tuple(map(tuple, belief)))
    for _ in range(rounds):
        total = [prior for _ in groups]
        seen = [[{GOOD: prior * p, BAD: prior * (1 - p), ABSTAIN: 0.0} for p in row] for row in belief]
        for votes, n in patterns.items():
            for g, share in enumerate(model.posterior(votes)):
                total[g] += n * share
                for k, vote in enumerate(votes):
                    seen[g][k][vote] += n * share
        chances = [[s[GOOD] / (s[GOOD] + s[BAD]) for s in row] for row in seen]
        chances[0] = [max(p, 1 - max_false_alarms) for p in chances[0]]
        model = LabelModel(tuple(n / sum(total) for n in total), tuple(map(tuple, chances)))
    return model


def quality_verdicts(documents: DataFrame, min_words: int = 50, max_repeat_percent: int = 50,
                     keep_from: float = 0.5) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``quality`` (probability) and ``kept``.

    ``base_failed`` marks texts under ``min_words`` words or with more than
    ``max_repeat_percent`` percent repeated words; they are never kept.  Others
    are kept from a quality of ``keep_from``.  Null and empty texts have no
    words and fail; repeated rows are judged separately and alike; an empty
    table gives no rows.  Only ``doc_id`` and ``text`` are read.  The vote
    combinations of all documents, at most three to the number of rules, are
    all that reaches the driver.
    """
    counts = stored(with_votes(with_text_counts(documents)), "quality-counts")
    patterns = {tuple(r["votes"]): r["count"] for r in counts.groupBy("votes").count().collect()}
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    judged = counts.withColumn("quality", fit_label_model(patterns).probability()).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= keep_from)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
