"""Scoring texts with n-gram counts held in a log-frequency Bloom filter.

The counts of words and word pairs are rounded down to powers of two.  An
n-gram of level L is put into the filter L times, as (n-gram, 1) to
(n-gram, L); probing it level by level until the first miss gives the level
back.  The filter has a largest size, so it can be sent to every worker whatever
the size of the corpus: it holds the common n-grams, and those it has no room
for are looked up by a join with all counts.  A text's probability mixes pair
counts with word counts.

Beside it, each text gets its exact probability under the smoothed word counts
alone.  Common words are looked up in a table of limited size; the others go
through a join with all counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from birdstream.llm.common import stored
from birdstream.llm.words import Words, mixed, pieces, signed, split_words

START, END = np.uint64(0x5354415254), np.uint64(0x454E44)
SEGMENT_BITS = 20
PROBES = 3
BITS_PER_ENTRY = 8
TEXT_START = -1
PARTS = ("word", "before", "pair")
LEFT_OUT = "array<struct<token:int,part:tinyint,gram:bigint,word:tinyint,before:tinyint,pair:tinyint>>"


def tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Token keys of all texts, an end after each, and the end positions."""
    ends = words.offsets[1:] + np.arange(len(words.offsets) - 1)
    keys = np.full(len(words.codes) + len(ends), END, dtype=np.uint64)
    inside = np.ones(len(keys), dtype=bool)
    inside[ends] = False
    keys[inside] = words.hashes()[words.codes] if len(words.codes) else []
    return keys, ends


def contexts(keys: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The key before each token, with a start before the first of each text."""
    before = np.empty_like(keys)
    before[1:] = keys[:-1]
    before[np.concatenate([[0], ends[:-1] + 1])[:len(ends)]] = START
    return before


def pair_keys(before: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return mixed(before, 1) ^ keys


def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (``size`` 1) and word pairs (2), added up within each batch."""
    for batch in pieces(batches, max_bytes=8 << 20):
        if not batch.num_rows:
            continue
        keys, ends = tokens(split_words(pc.ascii_lower(batch.column("text"))))
        for size, found in ((1, keys), (2, pair_keys(contexts(keys, ends), keys))):
            distinct, n = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(distinct), size, np.int8)), pa.array(signed(distinct)),
                                              pa.array(n.astype(np.int64))], ["size", "gram", "n"])


def _positions(grams: np.ndarray, level: int, segments: int) -> list[np.ndarray]:
    """Bits of (n-gram, level); all levels of an n-gram lie in one segment of the filter."""
    first, second = mixed(grams, 2 + level), mixed(grams, 99) | np.uint64(1)
    base = (grams % np.uint64(segments)) << np.uint64(SEGMENT_BITS)
    return [base | ((first + np.uint64(i) * second) >> np.uint64(64 - SEGMENT_BITS)) for i in range(PROBES)]


def _segment(segments: int):
    """Build one segment of the filter from the n-grams that belong to it."""
    def build(table: pa.Table) -> pa.Table:
        grams, levels = np.asarray(table["gram"]).view(np.uint64), np.asarray(table["level"])
        bits = np.zeros(1 << SEGMENT_BITS, dtype=bool)
        for level in range(1, int(levels.max()) + 1):
            for at in _positions(grams[levels >= level], level, segments):
                bits[at & np.uint64((1 << SEGMENT_BITS) - 1)] = True
        number = int(grams[0] % np.uint64(segments))
        return pa.table({"segment": pa.array([number], pa.int32()), "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()])})

    return build


def level_of(n: Column) -> Column:
    """The level of a count: 1 for one, and one more for each power of two."""
    return (F.floor(F.log2(n)) + 1).cast("tinyint")


@dataclass(frozen=True)
class FrequencyFilter:
    """The filter's bytes, how many segments they make up, and the lowest level it holds of words and of pairs."""

    bits: np.ndarray
    segments: int
    least_word: int
    least_pair: int

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """Level of each n-gram, 0 for those not found."""
        levels, alive, level = np.zeros(len(grams), np.int8), np.arange(len(grams)), 1
        while len(alive):
            hit = np.ones(len(alive), dtype=bool)
            for at in _positions(grams[alive], level, self.segments):
                hit &= (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
            alive = alive[hit]
            levels[alive] = level
            level += 1
        return levels


def build_filter(counts: DataFrame, max_bits: int = 1 << 28) -> FrequencyFilter:
    """Put n-gram counts (``size``, ``gram``, ``n``) into a filter of at most ``max_bits`` bits.

    Where room is short, n-grams below one power of two stay out, the same for
    the whole corpus; words keep half of the room at least.  The driver
    receives one count for each size and level, and the filter itself.
    """
    levelled = counts.select("size", "gram", level_of(F.col("n")).alias("level"))
    histogram = {(r["size"], r["level"]): r["count"] for r in levelled.groupBy("size", "level").count().collect()}
    entries = lambda size, least: sum(n * lv for (of, lv), n in histogram.items() if of == size and lv >= least)
    lowest = lambda size, room: next(lv for lv in range(1, 66) if entries(size, lv) <= room)
    room = max_bits // BITS_PER_ENTRY
    least_word = lowest(1, max(room // 2, room - entries(2, 1)))
    least_pair = lowest(2, room - entries(1, least_word))
    segments = max(1, (entries(1, least_word) + entries(2, least_pair)) * BITS_PER_ENTRY >> SEGMENT_BITS)
    kept = levelled.where(F.col("level") >= F.when(F.col("size") == 1, least_word).otherwise(least_pair))
    in_segment = F.pmod(F.pmod("gram", F.lit(segments)) + F.lit((1 << 64) % segments) * (F.col("gram") < 0).cast("int"), F.lit(segments))
    built = kept.groupBy(in_segment.alias("part")).applyInArrow(_segment(segments), "segment int, bits binary")
    size = 1 << SEGMENT_BITS - 3
    bits = np.zeros(segments * size, dtype=np.uint8)
    for row in built.toLocalIterator():
        bits[row["segment"] * size:(row["segment"] + 1) * size] = np.frombuffer(row["bits"], np.uint8)
    return FrequencyFilter(bits, segments, least_word, least_pair)


@dataclass(frozen=True)
class Totals:
    """Tokens, distinct tokens and texts of the training corpus."""

    tokens: int
    distinct: int
    texts: int

    def log_total(self) -> float:
        return float(np.log10(self.tokens + 0.5 * (self.distinct + 1)))

    def chance(self, pair, word, before, prior: float, larger=np.maximum):
        """Probability of a word after another, from the counts of the pair and of both; arrays or columns."""
        alone = (word + 0.5) / (self.tokens + 0.5 * (self.distinct + 1))
        return (pair + prior * alone) / (larger(before, pair) + prior)

    def count(self, levels: np.ndarray) -> np.ndarray:
        """Approximate count for each level: 0, 1, or the middle of its power of two."""
        return np.where(levels == TEXT_START, self.texts, np.where(levels > 1, 1.5 * 2.0 ** (levels - 1.0), levels))

    def count_column(self, level: Column) -> Column:
        """:meth:`count` of a column."""
        return F.when(level == TEXT_START, float(self.texts)).when(level > 1, 1.5 * F.pow(F.lit(2.0), level - 1)).otherwise(
            level.cast("double"))


def _common_words(words: DataFrame, max_words: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Keys and counts of the words from the lowest power of two that leaves at most ``max_words``; that power."""
    level = F.floor(F.log2("n")).cast("int")
    sizes = {r["level"]: r["count"] for r in words.groupBy(level.alias("level")).count().collect()}
    least = next(lv for lv in range(65) if sum(n for at, n in sizes.items() if at >= lv) <= max_words)
    table = words.where(F.col("n") >= float(2 ** least)).select("gram", "n").toArrow()
    keys, n = np.asarray(table["gram"], dtype=np.int64), np.asarray(table["n"], dtype=np.int64)
    order = np.argsort(keys)
    return keys[order], n[order], least


def _left_out(grams: FrequencyFilter, levels: dict[str, np.ndarray], learnt: np.ndarray) -> dict[str, np.ndarray]:
    """Which words, words before and pairs the filter may have had no room for.

    The levels of all n-grams below the lowest level held become 0.  ``learnt``
    marks tokens of training texts: theirs have been seen, so where only level 1
    is left out they are of that level.  A pair with a word that never occurs
    cannot occur either.
    """
    word, previous, pair = levels["word"], levels["before"], levels["pair"]
    below = lambda found, least: (found < least) & (found != TEXT_START) & (least > 1)
    least = {"word": grams.least_word, "before": grams.least_word, "pair": grams.least_pair}
    left = {part: below(levels[part], held) for part, held in least.items()}
    for part, where in left.items():
        levels[part][where] = learnt[where] & (least[part] == 2)
        left[part] = where & ~(learnt & (least[part] == 2))
    left["pair"] &= ((word != 0) | left["word"]) & ((previous != 0) | left["before"])
    return left


def _lookups(left: dict[str, np.ndarray], grams: dict[str, np.ndarray], levels: dict[str, np.ndarray], ends: np.ndarray) -> pa.Array:
    """For each text the n-grams to look up, with the levels known of their token.

    ``token`` tells apart the tokens that need several lookups; it is -1 for all others.
    """
    part = np.concatenate([np.full(np.count_nonzero(left[name]), k, np.int8) for k, name in enumerate(PARTS)])
    at = np.concatenate([np.flatnonzero(left[name]) for name in PARTS])
    gram = np.concatenate([grams[name][left[name]] for name in PARTS])
    order = np.argsort(at, kind="stable")
    at = at[order]
    several = sum(left[name].astype(np.int8) for name in PARTS)[at] > 1
    found = pa.StructArray.from_arrays([
        pa.array(np.where(several, at, -1).astype(np.int32)), pa.array(part[order]), pa.array(signed(gram[order])),
        *(pa.array(levels[name][at]) for name in PARTS)], ["token", "part", "gram", *PARTS])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(at, np.append(0, ends + 1)).astype(np.int32)), found)


def _scores_left_out(scored: DataFrame, counts: DataFrame, totals: Totals, prior: float) -> DataFrame:
    """For each ``row`` the score of the tokens whose n-grams had to be looked up in ``counts``."""
    size = F.when(F.col("part") == PARTS.index("pair"), 2).otherwise(1).cast("tinyint")
    asked = scored.select("row", F.inline("left_out")).withColumn("size", size)
    found = asked.join(counts.select("size", "gram", level_of(F.col("n")).alias("level")), ["size", "gram"], "left")
    known = found.select("row", "token", *[F.when(F.col("part") == k, F.coalesce("level", F.lit(0).cast("tinyint"))).otherwise(
        F.col(name)).alias(name) for k, name in enumerate(PARTS)])
    chance = totals.chance(*(totals.count_column(F.col(name)) for name in ("pair", "word", "before")), prior, F.greatest)
    score, alone = F.log10(F.least(chance, F.lit(1.0))), F.col("token") < 0
    tokens = known.groupBy("row", "token").agg(F.sum(F.when(alone, score)).alias("score"), *[F.max(name).alias(name) for name in PARTS])
    return tokens.groupBy("row").agg(F.sum(F.when(alone, F.col("score")).otherwise(score)).alias("score_left_out"))


def _scorer(shared, totals: Totals, prior: float):
    """Score texts with the broadcast filter and table of common words."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, common, common_n = shared.value
        row = TaskContext.get().partitionId() << 33
        for batch in pieces(batches, max_bytes=8 << 20):
            if not batch.num_rows:
                continue
            keys, ends = tokens(split_words(pc.ascii_lower(batch.column("text"))))
            starts = np.concatenate([[0], ends[:-1] + 1])
            distinct, code = np.unique(keys, return_inverse=True)
            at = np.minimum(np.searchsorted(common, signed(distinct)), max(len(common) - 1, 0))
            is_common = common[at] == signed(distinct) if len(common) else np.zeros(len(distinct), bool)
            exact = np.where(is_common, common_n[at] if len(common) else 0, 0)
            known = np.where(is_common, np.log10(exact + 0.5), 0.0)
            rare = np.flatnonzero(~is_common[code])
            level = np.append(grams.levels(distinct), np.int8(TEXT_START))
            before = np.concatenate([[0], code[:-1]])
            before[starts] = len(distinct)
            previous = contexts(keys, ends)
            asked = {"word": keys, "before": previous, "pair": pair_keys(previous, keys)}
            levels = {"word": level[code], "before": level[before], "pair": grams.levels(asked["pair"])}
            learnt = np.repeat(np.asarray(batch.column("learnt")).astype(bool), ends - starts + 1)
            left = _left_out(grams, levels, learnt)
            chance = totals.chance(*(totals.count(levels[name]) for name in ("pair", "word", "before")), prior)
            chance[left["word"] | left["before"] | left["pair"]] = 1.0
            text = np.searchsorted(ends, rare)
            yield pa.RecordBatch.from_arrays([
                pa.array(row + np.arange(len(ends))), batch.column("doc_id"), pa.array(ends - starts + 1),
                pa.array(np.add.reduceat(is_common[code].astype(np.int64), starts)), pa.array(np.add.reduceat(known[code], starts)),
                pa.array(np.add.reduceat(np.log10(np.minimum(chance, 1.0)), starts)),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(ends) + 1)).astype(np.int32)),
                                         pa.array(signed(keys[rare]))),
                _lookups(left, asked, levels, ends),
            ], ["row", "doc_id", "n_tokens", "n_known", "known", "score", "rare", "left_out"])
            row += len(ends)

    return score


def score_texts(documents: DataFrame, training: DataFrame, max_bits: int = 1 << 28, max_common: int = 1 << 20,
                prior: float = 5.0, learnt: Column | None = None) -> DataFrame:
    """One row per document: token counts, exact word score and model score.

    Tokens are the words in lower case (A to Z only) and one end.  ``n_known``
    counts tokens seen in ``training``, ``train_tokens`` is its size,
    ``base_score`` the exact log10 probability under smoothed word counts and
    ``score`` that of the pair model, where ``prior`` is the weight of the word
    probability against the pair counts.  ``learnt`` may tell which documents are
    among the ``training`` texts: it changes no score, but spares lookups of
    n-grams that occur only once.  Null and empty texts are a single end;
    repeated rows are scored each; without training texts all tokens are unknown.
    """
    counts = stored(training.select("text").mapInArrow(count_ngrams, "size byte, gram long, n long").groupBy(
        "size", "gram").agg(F.sum("n").alias("n")), "ngram-counts", free_shuffles=True)
    words = counts.where("size = 1")
    seen = words.agg(F.sum("n"), F.count("*"), F.sum(F.when(F.col("gram") == int(END), F.col("n")))).first()
    totals = Totals(*(int(v or 0) for v in seen))
    common, common_n, _ = _common_words(words, max_common)
    grams = build_filter(counts, max_bits)
    shared = documents.sparkSession.sparkContext.broadcast((grams, common, common_n))
    kind = documents.schema["doc_id"].dataType.simpleString()
    known = F.lit(False) if learnt is None else F.coalesce(learnt, F.lit(False))
    scored = stored(documents.select("doc_id", "text", known.alias("learnt")).mapInArrow(
        _scorer(shared, totals, prior), f"row long, doc_id {kind}, n_tokens long, n_known long, known double, score double, "
        f"rare array<long>, left_out {LEFT_OUT}"), "text-scores")
    rare = scored.select("row", F.explode("rare").alias("gram")).groupBy("gram", "row").agg(F.count("*").alias("times"))
    looked_up = rare.join(words.select("gram", "n"), "gram", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_score"))
    joined = scored.drop("rare", "left_out").join(looked_up, "row", "left").withColumn("score_left_out", F.lit(0.0))
    if max(grams.least_word, grams.least_pair) > 1:
        joined = joined.drop("score_left_out").join(_scores_left_out(scored, counts, totals, prior), "row", "left")
    return joined.select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(totals.tokens).cast("long").alias("train_tokens"),
        (F.col("known") + F.coalesce("rare_score", F.lit(0.0)) - F.col("n_tokens") * totals.log_total()).alias("base_score"),
        (F.col("score") + F.coalesce("score_left_out", F.lit(0.0))).alias("score"))
