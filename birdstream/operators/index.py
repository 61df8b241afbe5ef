"""The document index: last write wins per id, deletes, diffs and bulk actions.

An index row is ``id, value, src_timestamp, src_partition, src_offset``: the
document and the coordinates of the record that wrote it.  Every write of a
record with a usable id competes with the snapshot by those coordinates, so
the result does not depend on arrival order and replays change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from birdstream.functions import json as J
from birdstream.operators.latest import latest_by, latest_undeleted
from birdstream.operators.posts import with_doc

INDEX_COLUMNS = ["id", "value", "src_timestamp", "src_partition", "src_offset"]
INDEX_NAME = "twitter"
DOC_TYPE = "tweets"


def index_writes(records: DataFrame, allow_boolean: bool = True) -> DataFrame:
    """Records with a usable id as index rows (``id`` plus ``src_`` coordinates)."""
    return (
        with_doc(records)
        .select(
            J.post_id("doc", allow_boolean).alias("id"), "value",
            F.col("timestamp").alias("src_timestamp"), F.col("partition").alias("src_partition"),
            F.col("offset").alias("src_offset"),
        )
        .filter(F.col("id").isNotNull())
    )


def latest_documents(rows: DataFrame) -> DataFrame:
    """One index row per id: the greatest write by source coordinates."""
    return latest_by(rows, ["id"], ["src_timestamp", "src_partition", "src_offset"],
                     keep=["value", "src_timestamp", "src_partition", "src_offset"]).select(*INDEX_COLUMNS)


def final_index(snapshot: DataFrame, records: DataFrame, allow_boolean: bool = True) -> DataFrame:
    """The index after applying every write of ``records`` to ``snapshot``."""
    return latest_documents(snapshot.select(*INDEX_COLUMNS).unionByName(index_writes(records, allow_boolean)))


def index_without_deleted(snapshot: DataFrame, records: DataFrame, allow_boolean: bool = False) -> DataFrame:
    """The index after applying every write of ``records`` to ``snapshot``, without
    the ids that delete notices name (order of notice and write is irrelevant)."""
    changes = with_doc(records).select(
        J.post_id("doc", allow_boolean).alias("id"), J.deleted_id("doc").alias("deleted"), "value",
        F.col("timestamp").alias("src_timestamp"), F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
    )
    rows = snapshot.select(*INDEX_COLUMNS, F.lit(None).cast("string").alias("deleted")).unionByName(changes)
    return latest_undeleted(rows, INDEX_COLUMNS[2:], INDEX_COLUMNS[1:])


def upsert_diff(snapshot: DataFrame, final: DataFrame) -> DataFrame:
    """``inserted``, ``replaced`` or ``unchanged`` for every id of the final index."""
    before = snapshot.select(*[F.col(c).alias("_b_" + c) for c in INDEX_COLUMNS])
    joined = final.join(before, F.col("id") == F.col("_b_id"), "left")
    same = F.lit(True)
    for c in INDEX_COLUMNS[1:]:
        same = same & F.col(c).eqNullSafe(F.col("_b_" + c))
    return joined.select(
        "id",
        F.when(F.col("_b_id").isNull(), F.lit("inserted")).when(same, F.lit("unchanged")).otherwise(F.lit("replaced")).alias("change"),
    )


def index_consistency(snapshot: DataFrame) -> DataFrame:
    """Per snapshot row: the value parses, carries its own id, and its source
    coordinates are not shared with another row."""
    parsed = with_doc(snapshot)
    by_coord = Window.partitionBy("src_partition", "src_offset")
    own = J.post_id("doc", allow_boolean=False)
    return parsed.select(
        "id",
        F.col("doc").isNotNull().alias("parses"),
        F.coalesce(own == F.col("id"), F.lit(False)).alias("id_matches"),
        (F.count(F.lit(1)).over(by_coord) > 1).alias("coord_shared"),
    )


def bulk_action_lines(valid: DataFrame, index: str = INDEX_NAME, doc_type: str = DOC_TYPE) -> DataFrame:
    """Add ``action`` and ``source``: the two lines of a bulk index request.

    ``valid`` has ``id`` and ``value``.  The action names the index, type and
    id; the source is the value with its line breaks (all outside strings in
    strict JSON) turned into spaces, so each line is one line.
    """
    action = F.to_json(F.struct(F.struct(
        F.lit(index).alias("_index"), F.lit(doc_type).alias("_type"), F.col("id").alias("_id")
    ).alias("index")))
    return valid.withColumn("action", action).withColumn("source", F.regexp_replace("value", r"\r\n|[\r\n]", " "))
