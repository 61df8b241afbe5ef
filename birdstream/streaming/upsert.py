"""A keyed table kept current from a stream, on plain Parquet.

Each micro-batch is reduced to its latest row per key and written to its own
``batch_id=N`` folder (one ``attempt=`` folder per try; nothing is replaced).
A replayed batch writes the same rows again, which the last-write-wins read
absorbs, so it changes nothing, and no batch rewrites the whole table.  Readers take the latest row per key over a base
snapshot and all batch folders, ordered by the same columns, so the outcome
does not depend on the order in which batches arrived.

A table belongs to one checkpoint: batch ids restart with a new checkpoint.
Where the catalog supports ``MERGE INTO`` on a table format, the same
reduced batch can be merged instead.

Batches pile up as small folders, so :meth:`UpsertTable.compact` folds the
current table into a generation folder ``_compacted/upto=N``; readers then
take the newest generation plus only the batches after it.  Compaction never
removes anything, so a reader that started before it still sees a complete
table, and removing superseded folders is left to the table's owner.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from birdstream.operators.latest import latest_by
from birdstream.session import finished_attempts, finished_writes
from birdstream.streaming.runner import write_attempt


@dataclass
class UpsertTable:
    """Latest row per ``key`` by ``order``; ``columns`` are the stored columns.

    ``schema`` types the columns of a table that nothing was written to yet.
    """

    path: str
    key: list[str]
    order: list[str]
    columns: list[str]
    base: DataFrame | None = None
    schema: str | None = None

    def write_batch(self, rows: DataFrame, batch_id: int, known_nonempty: bool = False, max_records: int | None = None) -> bool:
        """Reduce ``rows`` and write them as batch ``batch_id``; False when empty.

        A batch without rows writes nothing at all; ``known_nonempty`` skips
        the check when the caller has already counted the rows.  ``max_records``
        bounds a file.
        """
        reduced = latest_by(rows.select(*self.columns), self.key, self.order,
                            keep=[c for c in self.columns if c not in self.key]).select(*self.columns)
        if not known_nonempty and rows.isEmpty():
            return False
        write_attempt(reduced, self.path, batch_id, max_records=max_records)
        return True

    def compact(self, spark: SparkSession) -> int | None:
        """Write the current table as a generation covering every batch written
        so far; returns the last batch id it covers (None if nothing to do)."""
        batches = finished_writes(spark, self.path, "batch_id")
        if not batches:
            return None
        upto = max(batches)
        if upto not in finished_writes(spark, f"{self.path}/_compacted", "upto"):
            write_attempt(self.read(spark), f"{self.path}/_compacted", upto, "upto")
        return upto

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table: base (or newest finished generation) plus later batches, latest per key."""
        parts = []
        generations = finished_writes(spark, f"{self.path}/_compacted", "upto")
        after = max(generations, default=-1)
        if generations:
            parts.append(spark.read.parquet(generations[after]).select(*self.columns))
        elif self.base is not None:
            parts.append(self.base.select(*self.columns))
        # All attempts: one made after a restart may hold only what was left to do.
        later = [path for batch, path in sorted(finished_attempts(spark, self.path, "batch_id")) if batch > after]
        if later:
            parts.append(spark.read.parquet(*later).select(*self.columns))
        if not parts:
            if self.schema is None:
                raise ValueError(f"nothing written to {self.path}")
            return spark.createDataFrame([], self.schema).select(*self.columns)
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        return latest_by(rows, self.key, self.order, keep=[c for c in self.columns if c not in self.key]).select(*self.columns)
