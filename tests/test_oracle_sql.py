"""Jobs against their reference SQL, run on DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from birdstream.plans import batch, streams
from birdstream.plans.oracles import oracle_queries
from compare import assert_same_rows, rows_of
from conftest import data_dir

TABLES = ["tweet_log", "feed_lines", "connect_log", "tweet_index", "text_lines", "track_terms"]
JOBS = {name: getattr(batch, name, None) or getattr(streams, name) for name in oracle_queries()}


def duck_rows(d, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, name, dataset):
    d = data_dir(dataset)
    actual = rows_of(JOBS[name](spark, d))
    assert_same_rows(actual, duck_rows(d, oracle_queries()[name]), f"{name} on {dataset}")
