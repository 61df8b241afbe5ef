"""Relevance search and retweet influence against plain Python."""

from __future__ import annotations

import random

import pytest

import plain_python as P
from birdstream.operators import influence, search
from birdstream.plans import streams
from birdstream.session import prepare, run_dir
from birdstream.streaming.runner import written
from compare import assert_same_rows, rows_of
from conftest import data_dir


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_search_scores(spark, dataset):
    d = data_dir(dataset)
    assert_same_rows(rows_of(streams.search_index_by_terms(spark, d)), P.search_index_by_terms(d), dataset)


def test_a_common_token_is_split_over_files(spark):
    # Made up for the test: one token is in every text.
    rows = [(str(i), ["the"] * (i % 3 + 1) + [f"w{i % 7}"]) for i in range(3_000)]
    texts = spark.createDataFrame(rows, "id STRING, tokens ARRAY<STRING>")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")  # So small a table would be merged into one part.
    index = search.postings(texts)
    spread = index.filter("token = 'the'").selectExpr("spark_partition_id() AS part").distinct().count()
    spark.conf.unset(merging)
    queries = spark.createDataFrame([("the",), ("the w3",), ("absent",)], "query STRING")
    assert spread > 1
    assert_same_rows(rows_of(search.search(texts, index, queries)), P.search_scores(dict(rows), {"the", "the w3", "absent"}), "search")


def scores(df):
    return {r["user_id"]: r["score"] for r in df.collect()}


def near(found, exact):
    assert found.keys() == exact.keys()
    assert all(abs(found[a] - exact[a]) <= 1e-4 * exact[a] for a in exact)
    assert not exact or abs(sum(found.values()) - 1) < 1e-9


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_influence_of_authors(spark, dataset):
    d = data_dir(dataset)
    near(scores(streams.retweet_influence(spark, d)), P.influence(P.retweet_pairs(d)))


def test_influence_in_circles(spark):
    # Made up for the test: a closed circle, an author who retweets only themselves, and a crowd around one author.
    pairs = [("a", "b"), ("b", "c"), ("c", "a"), ("self", "self"), *[(f"fan{i}", "star") for i in range(50)], ("star", "a"), ("star", "quiet")]
    pairs += random.Random(1).choices(pairs, k=40)
    prepare(spark)
    links = spark.createDataFrame(pairs, "source STRING, target STRING").groupBy("source", "target").count().withColumnRenamed("count", "times")
    near(scores(influence.influence(links, run_dir(spark, "influence-test"))), P.influence(pairs))
    assert influence.influence(links.limit(0), run_dir(spark, "influence-test")).count() == 0


def test_influence_sends_no_table_through_the_driver(spark, monkeypatch):
    # Made up for the test: three authors who retweet each other.
    links = spark.createDataFrame([("a", "b", 2), ("b", "c", 1), ("c", "a", 1)], "source STRING, target STRING, times BIGINT")
    plans = []

    def planned(rows, path):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return written(rows, path)

    monkeypatch.setattr(influence, "written", planned)
    influence.influence(links, run_dir(spark, "influence-plan-test"), tolerance=1.0)
    assert any("SortMergeJoin" in plan for plan in plans) and not any("Broadcast" in plan for plan in plans)
