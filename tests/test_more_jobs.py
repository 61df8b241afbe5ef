"""Decoding, lower-casing, replays, bulk lines and the approximate reports."""

from __future__ import annotations

from collections import Counter

import pytest

import plain_python as P
from birdstream.plans import batch
from compare import assert_same_rows, rows_of
from conftest import data_dir

DATASETS = ["odd", "sf0.01"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_connect_envelope_decode(spark, dataset):
    d = data_dir(dataset)
    assert_same_rows(rows_of(batch.connect_envelope_decode(spark, d)), P.connect_envelope_decode(d), "decode")


@pytest.mark.parametrize("dataset", DATASETS)
def test_lowercase_text_lines(spark, dataset):
    d = data_dir(dataset)
    assert_same_rows(rows_of(batch.lowercase_text_lines(spark, d)), P.lowercase_text_lines(d), "lower")


@pytest.mark.parametrize("dataset", DATASETS)
def test_replay_from_offsets(spark, dataset):
    d = data_dir(dataset)
    starts = {0: 0, 1: 10**12, 2: 37, 3: 105}
    actual = rows_of(batch.topic_replay_offsets(spark, d, starts))
    assert_same_rows(actual, P.topic_replay_offsets(d, starts), "replay offsets")


@pytest.mark.parametrize("dataset", DATASETS)
def test_bulk_source_lines(spark, dataset):
    d = data_dir(dataset)
    actual = rows_of(batch.bulk_index_actions(spark, d), ["partition", "offset", "id", "source"])
    assert_same_rows(actual, P.bulk_sources(d), "bulk sources")


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_distinct_authors_within_error(spark, dataset):
    d = data_dir(dataset)
    exact = P.exact_distinct_authors(d)
    got = {r.hour: r.authors_approx for r in batch.approx_distinct_authors(spark, d).collect()}
    assert set(got) == set(exact)
    for h, n in exact.items():
        assert abs(got[h] - n) <= 0.05 * n


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_follower_quantiles_rank_error(spark, dataset):
    d = data_dir(dataset)
    values = sorted(f for _, f, _ in P.author_latest_followers(d))
    n = len(values)
    rows = {r.p: r.followers_approx for r in batch.approx_follower_quantiles(spark, d).collect()}
    assert set(rows) == {0.5, 0.9, 0.99, 0.999}
    for p, v in rows.items():
        assert v in values
        lo = sum(x < v for x in values)
        hi = sum(x <= v for x in values)
        assert lo - 0.005 * n <= p * n <= hi + 0.005 * n


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_top_words_bounds(spark, dataset):
    d = data_dir(dataset)
    counts = Counter({w: c for w, c in P.text_word_counts(d).items() if w != ""})
    ranked = sorted(counts.values(), reverse=True)
    c100 = ranked[min(99, len(ranked) - 1)]
    got = {r.word: r.count_approx for r in batch.approx_top_words(spark, d).collect()}
    assert len(got) <= 100
    for w, c in got.items():
        assert abs(c - counts[w]) <= 0.01 * counts[w]
        assert counts[w] >= 0.98 * c100
    for w, c in counts.items():
        if c >= 1.02 * c100:
            assert w in got
