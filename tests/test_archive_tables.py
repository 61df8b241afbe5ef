"""Tables derived from the whole archive: author history, unified posts, the keyed topic, term suggestions."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import pytest

import plain_python as P
from birdstream.operators import authors
from birdstream.plans import streams
from birdstream.session import prepare
from birdstream.sources.archive import RECORD_SCHEMA
from compare import assert_same_rows, rows_of
from conftest import data_dir


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", ["author_history", "unify_posts", "suggest_track_terms", "feed_to_status_table"])
def test_job_matches_plain_python(spark, name, dataset):
    d = data_dir(dataset)
    assert_same_rows(rows_of(getattr(streams, name)(spark, d)), getattr(P, name)(d), f"{name} on {dataset}")


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_keyed_topic_keeps_posts_in_order(spark, dataset):
    d = data_dir(dataset)
    stored = {(r["partition"], r["offset"]): r for r in P.load(d, "tweet_log")}
    rows = streams.rekey_post_topic(spark, d).collect()
    assert len(rows) == len(stored) == len({(r["partition"], r["offset"]) for r in rows})
    by_key = defaultdict(list)
    for r in rows:
        old = stored[r["src_partition"], r["src_offset"]]
        o = P.obj(old["value"])
        assert r["value"] == old["value"] and r["key"] == (P.post_id(o) or P.deleted(o))
        if r["key"] is not None:
            by_key[r["key"]].append(((old["timestamp"], r["src_partition"], r["src_offset"]), r["partition"], r["offset"]))
    assert {r["partition"] for r in rows} == set(range(6))
    for places in by_key.values():
        places.sort()
        offsets = [offset for _, _, offset in places]
        assert len({partition for _, partition, _ in places}) == 1 and offsets == sorted(offsets)


def test_a_profile_that_returns_starts_a_new_period(spark):
    """Made-up records of one author, who changes name and changes it back minutes later."""
    prepare(spark)
    start = datetime(2026, 3, 3, 12, 0)
    names = ["a", "a", "b", "a", "a"]
    rows = [(None, f'{{"user":{{"id_str":"7","name":"{n}","followers_count":5}}}}', "t", 0, k, start + timedelta(seconds=45 * k))
            for k, n in enumerate(names)]
    found = authors.author_history(spark.createDataFrame([*rows, rows[2]], RECORD_SCHEMA)).orderBy("version").collect()
    at = lambda k: rows[k][5]
    assert [(r["version"], r["name"], r["valid_from"], r["valid_to"]) for r in found] == [
        (1, "a", at(0), at(2)), (2, "b", at(2), at(3)), (3, "a", at(3), None)]
