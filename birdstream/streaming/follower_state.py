"""Alerts when an author's follower count rises above a threshold, from state kept per author."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from birdstream.functions import json as J
from birdstream.operators.posts import with_doc
from birdstream.session import prepare
from birdstream.streaming.jobs import topic_stream, use_rocksdb
from birdstream.streaming.runner import read_attempts, run_to_end, start, write_attempt

READING = ["at", "partition", "offset", "followers"]
CHANGES = ("user_id STRING, partition INT, offset BIGINT, crossed_at BIGINT, followers BIGINT, previous_followers BIGINT, "
           "holds BOOLEAN")
MAX_READINGS = 1024  # In one value of the state.


class CrossingTracker(StatefulProcessor):
    """Keeps an author's readings (time, partition, offset, followers) in order, in slices of bounded size.

    Most authors need one slice, so a batch costs them a few calls to the
    state.  A slice is known by the time at which it starts; the first one also
    takes all earlier readings.  One that grows too large is split.

    A late reading can make or undo a crossing, its own or that of the next
    reading.  So a batch compares the crossings of the slices it touches, and of
    the slice after each, before and after it, and emits what changed.  All
    other slices stay unread.
    """

    def __init__(self, threshold: int):
        self.threshold = threshold

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.slices = handle.getMapState("slices", "start BIGINT", "readings BINARY")
        self.index = handle.getValueState("index", "starts BINARY")

    def _readings(self, start: int) -> np.ndarray:
        return np.frombuffer(self.slices.getValue((start,))[0], np.int64).reshape(-1, len(READING))

    def _crossings(self, starts: list[int], readings: Callable[[int], np.ndarray], wanted: set[int]) -> dict[tuple, tuple]:
        """Crossings in the ``wanted`` slices by partition and offset; ``starts`` lists all slices."""
        found = {}
        for k, start in enumerate(starts):
            if start not in wanted:
                continue
            rows = readings(start)
            if k:
                rows = np.concatenate([readings(starts[k - 1])[-1:], rows])
            count = rows[:, 3]
            for i in np.flatnonzero((count[1:] > self.threshold) & (count[:-1] <= self.threshold)) + 1:
                at, partition, offset, followers = rows[i].tolist()
                found[partition, offset] = (at, followers, int(count[i - 1]))
        return found

    @staticmethod
    def _split(start: int, readings: np.ndarray) -> dict[int, np.ndarray]:
        """Sorted readings in slices of about ``MAX_READINGS``; those of one time stay together."""
        if len(readings) <= 2 * MAX_READINGS:
            return {start: readings}
        times = readings[:, 0]
        cuts = np.unique(np.searchsorted(times, times[MAX_READINGS::MAX_READINGS]))
        pieces = np.split(readings, cuts[cuts > 0])
        return {start: pieces[0], **{int(piece[0, 0]): piece for piece in pieces[1:]}}

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        fresh = np.concatenate([batch[READING].to_numpy(np.int64) for batch in rows])
        old = np.frombuffer(self.index.get()[0], np.int64).tolist() if self.index.exists() else []
        known = old or [int(fresh[:, 0].min())]
        slice_of, changed = np.maximum(np.searchsorted(known, fresh[:, 0], "right") - 1, 0), {}
        for k in np.unique(slice_of).tolist():
            mine = fresh[slice_of == k]
            changed |= self._split(known[k], np.unique(np.concatenate([self._readings(known[k]), mine]) if old else mine, axis=0))
        starts = sorted({*known, *changed})
        following = dict(zip(starts, starts[1:]))
        wanted = changed.keys() | {following[start] for start in changed if start in following}
        before = self._crossings(old, self._readings, wanted)
        after = self._crossings(starts, lambda start: changed[start] if start in changed else self._readings(start), wanted)
        for start, readings in changed.items():
            self.slices.updateValue((start,), (readings.tobytes(),))
        if len(starts) > len(old):
            self.index.update((np.array(starts, np.int64).tobytes(),))
        news = [(key[0], *place, *crossing, True) for place, crossing in after.items() if before.get(place) != crossing]
        news += [(key[0], *place, *crossing, False) for place, crossing in before.items() if place not in after]
        if news:
            yield pd.DataFrame(news, columns=[c.split()[0] for c in CHANGES.split(", ")])

    def close(self) -> None:
        pass


def readings(log: DataFrame) -> DataFrame:
    """The author and follower count of every record that has both.

    They come out of a generator, as the document does (see
    :mod:`birdstream.operators.posts`): a plain filter on them would move below
    the projection and read both from the document a second time.
    """
    fields = F.struct(J.author_id("doc").alias("user_id"), J.user_followers("doc").alias("followers"))
    read = with_doc(log).select(F.unix_micros("timestamp").alias("at"), "partition", "offset", F.inline(F.array(fields)))
    return read.filter("user_id is not null and followers is not null").select("user_id", *READING)


def follower_crossings(spark: SparkSession, source: str | DataFrame, work: str, threshold: int = 10000,
                       poll_records: int | None = None, trigger: dict | None = None,
                       publish: Callable[[DataFrame], None] | None = None) -> None:
    """Append every crossing of ``threshold`` to ``<work>/crossings`` in the batch that shows it.

    A crossing is a record above the threshold whose author's record before it,
    by timestamp, partition and offset, is not.  Where a late record shows an
    earlier answer to be wrong, its correction follows (``holds`` is false for a
    withdrawn crossing).  ``publish`` also gets each batch's changes.
    """
    prepare(spark)
    use_rocksdb(spark)
    read = readings(topic_stream(spark, source, work, poll_records))
    changes = read.groupBy("user_id").transformWithStateInPandas(
        statefulProcessor=CrossingTracker(threshold), outputStructType=CHANGES, outputMode="Update", timeMode="None")

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("crossed_at", F.timestamp_micros("crossed_at"))
        write_attempt(batch, f"{work}/crossings", batch_id)
        if publish:
            publish(batch)

    writer = changes.writeStream.outputMode("update").foreachBatch(emit).option("checkpointLocation", f"{work}/checkpoint")
    run_to_end(start(writer.queryName("follower_crossings"), trigger))


def current_crossings(spark: SparkSession, work: str) -> DataFrame:
    """The crossings that hold after all batches so far."""
    changes = read_attempts(spark, f"{work}/crossings", schema=CHANGES.replace("crossed_at BIGINT", "crossed_at TIMESTAMP") + ", batch_id BIGINT")
    last = changes.groupBy("user_id", "partition", "offset").agg(
        F.max_by(F.struct("crossed_at", "followers", "previous_followers", "holds"), "batch_id").alias("last"))
    return last.select("user_id", "partition", "offset", "last.*").filter("holds").drop("holds")
