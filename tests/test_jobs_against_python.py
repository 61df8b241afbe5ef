"""Each batch job against its plain-Python reading, on odd rows and at sf0.01."""

from __future__ import annotations

import pytest

import plain_python as P
from birdstream.plans import batch
from compare import assert_same_rows, rows_of
from conftest import data_dir

DATASETS = ["odd", "sf0.01"]

# job name -> (plain-Python function, columns of the job to compare)
CASES = {
    "follower_counts": (P.follower_counts, None),
    "tweet_ids": (P.tweet_ids, None),
    "bad_record_quarantine": (P.bad_record_quarantine, None),
    "typed_statuses": (P.typed_statuses, None),
    "route_with_deletes": (P.route, None),
    "message_kind_counts": (P.message_kind_counts, None),
    "effective_track_terms": (P.effective_terms, None),
    "matched_terms": (P.matched_terms, None),
    "term_hourly_counts": (P.term_hourly_counts, None),
    "author_activity": (P.author_activity, None),
    "important_by_author": (P.important_by_author, None),
    "author_latest_followers": (P.author_latest_followers, None),
    "threshold_crossings": (P.threshold_crossings, None),
    "author_burst_sessions": (P.author_burst_sessions, None),
    "top_authors": (P.top_authors, None),
    "key_value_consistency": (P.key_value_consistency, None),
    "daily_post_stats": (P.daily_post_stats, None),
    "important_share_hourly": (P.important_share_hourly, None),
    "follower_threshold_sweep": (P.follower_threshold_sweep, None),
    "redelivery_report": (P.redelivery_report, None),
    "reject_reason_hourly": (P.reject_reason_hourly, None),
    "rate_limit_losses": (P.rate_limit_losses, None),
    "retweet_sources": (P.retweet_sources, None),
    "hashtag_counts": (P.hashtag_counts, None),
    "hashtag_trends_hourly": (P.hashtag_trends_hourly, None),
    "tweet_word_counts": (P.tweet_word_counts, None),
    "latest_tweet_versions": (P.latest_tweet_versions, None),
    "index_apply_deletes": (P.index_apply_deletes, None),
    "index_upsert_diff": (P.index_upsert_diff, None),
    "index_consistency_check": (P.index_consistency_check, None),
    "delete_notice_audit": (P.delete_notice_audit, None),
    "delete_lag": (P.delete_lag, None),
    "feed_topic_reconcile": (P.feed_topic_reconcile, None),
    "connector_producer_reconcile": (P.connector_producer_reconcile, None),
    "important_connect_statuses": (P.important_connect_statuses, ["partition", "offset", "followers_count", "value"]),
    "envelope_schema_drift": (P.envelope_schema_drift, None),
    "feed_file_audit": (P.feed_file_audit, None),
    "split_words": (P.split_words, None),
    "top_words_hourly": (P.top_words_hourly, None),
}


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_plain_python(spark, name, dataset):
    brute, columns = CASES[name]
    d = data_dir(dataset)
    actual = rows_of(getattr(batch, name)(spark, d), columns)
    assert_same_rows(actual, brute(d), f"{name} on {dataset}")


@pytest.mark.parametrize("dataset", DATASETS)
def test_important_tweets_keeps_records_unchanged(spark, dataset):
    d = data_dir(dataset)
    expected = [(p, o, t, k, v) for p, o, t, k, v, _ in P.important(d)]
    actual = rows_of(batch.important_tweets(spark, d), ["partition", "offset", "timestamp", "key", "value"])
    assert_same_rows(actual, expected, "important_tweets")


@pytest.mark.parametrize("dataset", DATASETS)
def test_final_index(spark, dataset):
    d = data_dir(dataset)
    expected = [(i, *row) for i, row in P.final_index(d).items()]
    assert_same_rows(rows_of(batch.final_index(spark, d)), expected, "final_index")


@pytest.mark.parametrize("dataset", DATASETS)
def test_connect_status_table(spark, dataset):
    d = data_dir(dataset)
    expected = [(sid, p.get("text") if P.is_str(p.get("text")) else None, as_of)
                for sid, (p, as_of) in P.connect_status_table(d).items()]
    actual = rows_of(batch.connect_status_table(spark, d), ["id_str", "text", "as_of"])
    assert_same_rows(actual, expected, "connect_status_table")
