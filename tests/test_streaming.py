"""Streaming jobs: restarts, bounded batches, state and independent readers."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import plain_python as P
from birdstream.plans import batch, streams
from birdstream.session import run_dir
from birdstream.sources.archive import RECORD_COLUMNS, RECORD_SCHEMA, table_path
from birdstream.streaming.runner import read_attempts
from compare import assert_same_rows, rows_of
from conftest import data_dir


def write_lines(spark, folder, values):
    rows = [(None, v, "input-topic", 0, i, None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, RECORD_SCHEMA).withColumn("timestamp", F.current_timestamp())
    df.coalesce(1).write.mode("append").parquet(folder)


def test_stream_equals_backfill(spark):
    d = data_dir("odd")
    stream_rows = rows_of(streams.important_tweets_stream(spark, d), ["partition", "offset", "value"])
    backfill_rows = rows_of(streams.important_tweets_backfill(spark, d), ["partition", "offset", "value"])
    assert_same_rows(stream_rows, backfill_rows, "stream vs backfill")


def test_indexer_equals_batch_and_restart(spark):
    d = data_dir("sf0.001")
    expected = [(i, *row) for i, row in P.final_index(d).items()]
    assert_same_rows(rows_of(streams.tweet_indexer(spark, d)), expected, "indexer")
    assert_same_rows(rows_of(streams.restart_after_failure(spark, d)), expected, "indexer after restart")


def test_word_count_stream_matches_python(spark):
    d = data_dir("sf0.01")
    expected = P.text_word_counts(d)
    assert_same_rows(rows_of(streams.word_count_stream(spark, d)), list(expected.items()), "word counts")
    looked = rows_of(streams.word_count_lookup(spark, d))
    assert looked == [("bitcoin", expected["bitcoin"])]


def test_fan_out_readers_see_everything(spark):
    d = data_dir("sf0.001")
    rows = streams.fan_out_readers(spark, d).groupBy("reader").count().collect()
    total = pq.ParquetFile(table_path(d, "tweet_log")).metadata.num_rows
    assert {r.reader: r["count"] for r in rows} == {"important_filter": total, "indexer": total}


def test_connector_ingest_envelopes_round_trip(spark):
    d = data_dir("sf0.01")
    out = streams.connector_status_ingest(spark, d)
    expected = P.connector_statuses(d)
    cols = ["file_name", "line_no", "id_str", "user_id", "followers_count", "text"]
    assert_same_rows(rows_of(out, cols), expected, "connector statuses")
    decoded = out.select(*cols[:2], F.from_json("envelope", "payload STRUCT<id_str STRING, user_id STRING, "
                                                "followers_count BIGINT, text STRING>").alias("e"))
    assert_same_rows(rows_of(decoded.select(*cols[:2], "e.payload.*"), cols), expected, "envelope decode")


def test_envelope_encode_round_trip(spark):
    from birdstream.operators.formats import TYPED_STATUS_COLUMNS, decode_envelopes

    d = data_dir("odd")
    typed = batch.typed_statuses(spark, d)
    encoded = batch.envelope_encode(spark, d)
    decoded = decode_envelopes(encoded, typed.select(*TYPED_STATUS_COLUMNS).schema)
    assert_same_rows(rows_of(decoded), rows_of(typed), "envelope round trip")


def test_avro_export_round_trip(spark):
    d = data_dir("odd")
    expected = [r[2:] for r in P.typed_statuses(d)]
    assert_same_rows(rows_of(streams.avro_export(spark, d)), expected, "avro")


def test_bulk_actions_and_acks(spark):
    import json

    from birdstream.sources.bulk import bulk_send

    def send(lines):
        # A stand-in for a search index that accepts every document, one a request.
        assert len(lines) == 2
        return [{"status": 201, "_id": json.loads(lines[0])["index"]["_id"]}]

    d = data_dir("sf0.001")
    lines = streams.bulk_index_actions(spark, d)
    actions = lines.collect()
    expected = P.bulk_index_actions(d)
    assert len(actions) == len(expected)
    for r in actions:
        assert json.loads(r.action) == {"index": {"_index": "twitter", "_type": "tweets", "_id": r.id}}
        assert "\n" not in r.source and "\r" not in r.source
        assert json.loads(r.source) is not None
    acks = bulk_send(lines, send, batch_size=1).collect()
    assert len(acks) == len(expected) and all(r.ok and r.acked_id == r.id for r in acks)


def test_bulk_send_groups_and_fails_on_retryable(spark):
    from birdstream.sources.bulk import bulk_send

    # Made-up actions for a stand-in index client.
    rows = [(0, i, str(i), '{"index":{"_id":"%d"}}' % i, "{}") for i in range(250)]
    actions = spark.createDataFrame(rows, "partition INT, offset BIGINT, id STRING, action STRING, source STRING").coalesce(1)

    def send_ok(lines):
        assert len(lines) <= 200
        return [{"status": 201, "_id": str(i)} for i in range(len(lines) // 2)]

    assert bulk_send(actions, send_ok).count() == 250

    def send_reject(lines):
        return [{"status": 400, "error": "mapper"} for _ in range(len(lines) // 2)]

    assert bulk_send(actions, send_reject).filter("ok").count() == 0

    def send_busy(lines):
        return [{"status": 503} for _ in range(len(lines) // 2)]

    with pytest.raises(Exception):
        bulk_send(actions, send_busy).count()


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_quarantine_stream_writes_both_sides(spark, dataset):
    d = data_dir(dataset)
    assert_same_rows(rows_of(streams.bad_record_quarantine(spark, d)), P.bad_record_quarantine(d), "quarantine")


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_route_writes_per_target(spark, dataset):
    d = data_dir(dataset)
    assert_same_rows(rows_of(streams.route_statuses_deletes(spark, d)), P.route(d), "route")


def test_connect_status_upsert_equals_batch(spark):
    d = data_dir("sf0.01")
    assert_same_rows(rows_of(streams.connect_status_table(spark, d)), rows_of(batch.connect_status_table(spark, d)),
                     "status upsert")


def test_envelope_folder_round_trip(spark):
    from birdstream.operators.formats import TYPED_STATUS_COLUMNS, decode_envelopes

    d = data_dir("odd")
    typed = batch.typed_statuses(spark, d)
    decoded = decode_envelopes(streams.envelope_encode(spark, d), typed.select(*TYPED_STATUS_COLUMNS).schema)
    assert_same_rows(rows_of(decoded), rows_of(typed), "envelope folder")


def test_upsert_table_compaction_keeps_the_table(spark):
    from birdstream.streaming.upsert import UpsertTable

    # Made-up writes: (id, value, version) with the version as the order.
    schema = "id STRING, value STRING, version BIGINT"
    work = run_dir(spark, "test_compaction")
    base = spark.createDataFrame([("a", "a0", 0), ("b", "b0", 0)], schema)
    table = UpsertTable(f"{work}/t", ["id"], ["version"], ["id", "value", "version"], base=base)
    table.write_batch(spark.createDataFrame([("a", "a1", 1), ("c", "c1", 1), ("a", "a2", 2)], schema), 0)
    table.write_batch(spark.createDataFrame([("b", "b3", 3)], schema), 1)
    before = sorted(tuple(r) for r in table.read(spark).collect())
    assert before == [("a", "a2", 2), ("b", "b3", 3), ("c", "c1", 1)]
    assert table.compact(spark) == 1
    assert sorted(tuple(r) for r in table.read(spark).collect()) == before
    table.write_batch(spark.createDataFrame([("c", "c4", 4), ("a", "old", 0)], schema), 2)
    table.write_batch(spark.createDataFrame([("b", "b3", 3)], schema), 1)
    assert sorted(tuple(r) for r in table.read(spark).collect()) == [("a", "a2", 2), ("b", "b3", 3), ("c", "c4", 4)]
    assert table.compact(spark) == 2
    assert sorted(tuple(r) for r in table.read(spark).collect()) == [("a", "a2", 2), ("b", "b3", 3), ("c", "c4", 4)]


def test_latest_versions_ignore_order_and_replays(spark):
    from birdstream.operators.latest import latest_by
    from birdstream.operators.records import split_valid

    d = data_dir("odd")
    log = spark.read.parquet(table_path(d, "tweet_log"))
    replayed = log.unionByName(log.sample(fraction=0.3, seed=7)).orderBy(F.rand(11))
    order = ["timestamp", "partition", "offset"]
    keep = ["value", *order]
    once = latest_by(split_valid(log)[0], ["id"], order, keep=keep)
    again = latest_by(split_valid(replayed)[0], ["id"], order, keep=keep)
    assert_same_rows(rows_of(again), rows_of(once), "replayed input")
    twice = latest_by(once, ["id"], order, keep=keep)
    assert_same_rows(rows_of(twice), rows_of(once), "applied to its own output")


def test_repeated_attempts_are_read_once(spark):
    from birdstream.streaming.runner import write_attempt

    # Made-up batch rows; batch 1 is written twice, as after a restart.
    work = run_dir(spark, "test_attempts")
    first = spark.createDataFrame([(1, "x"), (2, "y")], "n INT, s STRING")
    write_attempt(first, f"{work}/out", 0)
    write_attempt(spark.createDataFrame([(3, "z")], "n INT, s STRING"), f"{work}/out", 1)
    write_attempt(spark.createDataFrame([(3, "z")], "n INT, s STRING"), f"{work}/out", 1)
    got = sorted((r.batch_id, r.n, r.s) for r in read_attempts(spark, f"{work}/out").collect())
    assert got == [(0, 1, "x"), (0, 2, "y"), (1, 3, "z")]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_streaming_deletes_equal_batch_deletes(spark, dataset):
    d = data_dir(dataset)
    assert_same_rows(rows_of(streams.index_with_deletes_stream(spark, d)), P.index_apply_deletes(d), "stream deletes")
