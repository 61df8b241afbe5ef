"""Physical plans: no Python in transforms, one parse per read, pruning and pushdown."""

from __future__ import annotations

import inspect

import pytest

from birdstream.operators import records
from birdstream.operators.terms import keyword_match, literal_terms
from birdstream.plans import batch
from birdstream.session import prepare
from birdstream.sources.archive import RECORD_SCHEMA, replay_from_offsets, table_path
from conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF", "MapInArrow")
BATCH_JOBS = [n for n, f in inspect.getmembers(batch, inspect.isfunction)
              if f.__module__ == batch.__name__ and not n.startswith("_")]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_batch_jobs(spark, name):
    plan = plan_text(getattr(batch, name)(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), name


@pytest.mark.parametrize("name", ["latest_tweet_versions", "author_activity", "threshold_crossings",
                                  "author_burst_sessions", "bad_record_quarantine", "tweet_word_counts",
                                  "redelivery_report", "important_tweets", "follower_counts", "daily_post_stats",
                                  "late_record_report", "feed_file_audit", "index_apply_deletes",
                                  "term_hourly_counts", "hashtag_trends_hourly"])
def test_one_parse_per_record(spark, name):
    """Each record is parsed by one generator, shared by every branch of the plan.

    Checked on the static plan, where reused exchanges are visible.
    """
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(getattr(batch, name)(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    parses = text.count("parseJson(")
    assert parses <= 1, name
    assert text.count("FileScan") - text.count("ReusedExchange") <= 1 + parses, name


@pytest.mark.parametrize("name, shuffles", [("threshold_crossings", 1), ("late_record_report", 2)])
def test_records_are_not_shuffled_again_for_the_summary(spark, name, shuffles):
    """Beside the shuffles of the records, only slice summaries move (broadcasts off)."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(getattr(batch, name)(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    moved = [line for line in text.splitlines() if "Exchange hashpartitioning" in line and "Reused" not in line]
    assert len(moved) <= shuffles + (1 if name == "threshold_crossings" else 2), text


def test_time_replay_only_filters_the_scan(spark):
    plan = plan_text(batch.topic_replay_time(spark, data_dir("sf0.01")))
    assert "Exchange" not in plan
    assert "GreaterThanOrEqual(offset" in plan


def _direct_log(spark):
    prepare(spark)
    return spark.read.schema(RECORD_SCHEMA).parquet(table_path(data_dir("sf0.001"), "tweet_log"))


def test_follower_filter_is_one_stage_with_pruned_scan(spark):
    df = records.important(_direct_log(spark)).select("partition", "offset", "value")
    plan = plan_text(df)
    assert "Exchange" not in plan
    assert "WholeStageCodegen" in df._jdf.queryExecution().executedPlan().toString() or "*(" in plan
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "timestamp" not in scan.split("ReadSchema")[1]


def test_keyword_filter_has_no_shuffle(spark):
    terms = literal_terms(spark, ["kafka", "bitcoin"])
    df = keyword_match(_direct_log(spark), terms)
    assert "Exchange" not in plan_text(df)


def test_offset_replay_pushes_down(spark):
    df = replay_from_offsets(_direct_log(spark), {0: 100, 3: 7})
    scan = [line for line in plan_text(df).splitlines() if "FileScan" in line][0]
    assert "offset" in scan.split("PushedFilters")[1]
