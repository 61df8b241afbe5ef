"""Bulk writes of documents to a search index, from executors.

The index client is a plain callable ``send(lines) -> items``: it takes the
lines of one bulk request (an action line and a source line per document)
and returns one result per action: ``{"status": int, "_id": str, "error": str}``.
Each task groups its rows into requests of at most ``batch_size`` actions.
Ids are explicit, so a retried task rewrites the same documents.  A
retryable item failure (429 or 5xx) fails the task, and so the batch; other
item failures come back as rejected rows.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# The writer runs in Python workers, which may not have this package on their
# path; ship this module's code with the task instead of importing it by name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESULT_SCHEMA = "partition INT, offset BIGINT, id STRING, acked_id STRING, ok BOOLEAN, error STRING"
RETRYABLE = {429, 500, 502, 503, 504}


class RetryableBulkError(RuntimeError):
    """A bulk item failed in a way that a later attempt may fix."""


def _flush(rows: list, send: Callable[[list[str]], list[dict]]) -> pd.DataFrame:
    lines = []
    for r in rows:
        lines.append(r.action)
        lines.append(r.source)
    items = send(lines)
    if len(items) != len(rows):
        raise RetryableBulkError(f"bulk response has {len(items)} items for {len(rows)} actions")
    out = []
    for r, item in zip(rows, items):
        status = int(item.get("status", 0))
        if status in RETRYABLE:
            raise RetryableBulkError(f"document {r.id}: status {status}")
        ok = 200 <= status < 300
        out.append((r.partition, r.offset, r.id, item.get("_id") if ok else None, ok,
                    None if ok else str(item.get("error", status))))
    return pd.DataFrame(out, columns=["partition", "offset", "id", "acked_id", "ok", "error"])


def bulk_send(actions: DataFrame, send: Callable[[list[str]], list[dict]], batch_size: int = 100) -> DataFrame:
    """Send ``actions`` (``partition, offset, id, action, source``) in bulk
    requests of at most ``batch_size`` and return one result row per action.

    The result is lazy: write or persist it once, or the requests are sent again.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending = []
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                pending.append(row)
                if len(pending) >= batch_size:
                    yield _flush(pending, send)
                    pending = []
        if pending:
            yield _flush(pending, send)

    return actions.select("partition", "offset", "id", "action", "source").mapInPandas(run, RESULT_SCHEMA)
