"""Reference SQL of the queries whose result plain SQL states exactly.

The SQL runs on DuckDB with each stored table registered as a view under its
name.  It shares no code with the Spark jobs, so agreement is a real check.
Queries that read JSON payloads have no entry: their strict-JSON rule is
checked against an independent reading in the tests instead.
"""

from __future__ import annotations

from birdstream.operators.audit import LATE_RECORD_REPORT_SQL, PARTITION_OFFSET_GAPS_SQL, PARTITION_THROUGHPUT_SQL
from birdstream.operators.formats import CONNECT_RESTART_DEDUP_SQL
from birdstream.operators.records import COORDINATE_IDS_SQL
from birdstream.sources.archive import TOPIC_REPLAY_TIME_SQL, TOPIC_SCAN_SQL


def oracle_queries() -> dict[str, str]:
    """Query name to reference SQL."""
    return {
        "topic_scan": TOPIC_SCAN_SQL,
        "topic_replay_offsets": TOPIC_SCAN_SQL,
        "topic_replay_time": TOPIC_REPLAY_TIME_SQL,
        "coordinate_ids": COORDINATE_IDS_SQL,
        "partition_offset_gaps": PARTITION_OFFSET_GAPS_SQL,
        "partition_throughput": PARTITION_THROUGHPUT_SQL,
        "late_record_report": LATE_RECORD_REPORT_SQL,
        "connect_restart_dedup": CONNECT_RESTART_DEDUP_SQL,
    }
