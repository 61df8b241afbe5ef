"""Typed statuses and the connector's message formats.

A connector writes each record either as a self-describing JSON envelope
``{"schema": {...}, "payload": {...}}`` or, with schemas off, as the bare
payload.  Encoding builds the schema description once from the DataFrame's
schema and the payload with ``to_json``; decoding reads either form back.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from birdstream.functions import json as J
from birdstream.operators.latest import latest_by
from birdstream.operators.posts import with_doc
from birdstream.operators.records import DELETE_TOPIC, STATUS_TOPIC

TYPED_STATUS_COLUMNS = ["id_str", "user_id", "followers_count", "text", "created_at"]
STATUS_SCHEMA_NAME = "social.feed.Status"
# Connector name of the logical type of a timestamp held as epoch milliseconds.
TIMESTAMP_LOGICAL = "org.apache.kafka.connect.data.Timestamp"


def typed_status_fields(doc: Column) -> list[Column]:
    """id_str, user_id, followers_count, text and created_at of a post document."""
    return [
        J.post_id(doc).alias("id_str"),
        J.author_id(doc).alias("user_id"),
        J.user_followers(doc).alias("followers_count"),
        J.post_text(doc).alias("text"),
        J.epoch_millis_time(J.member(doc, "$.timestamp_ms")).alias("created_at"),
    ]


def typed_statuses(records: DataFrame) -> DataFrame:
    """One typed status row per record with a usable id (repeats repeat)."""
    parsed = with_doc(records)
    return parsed.select("partition", "offset", *typed_status_fields(F.col("doc"))).filter(
        F.col("id_str").isNotNull()
    )


# ---------------------------------------------------------------------------
# JSON envelopes
# ---------------------------------------------------------------------------

_CONNECT_TYPES = {
    T.StringType: "string",
    T.LongType: "int64",
    T.IntegerType: "int32",
    T.ShortType: "int16",
    T.ByteType: "int8",
    T.BooleanType: "boolean",
    T.DoubleType: "float64",
    T.FloatType: "float32",
    T.TimestampType: "int64",
}


def _field_schema(field: T.StructField, required: set[str]) -> dict:
    dtype = field.dataType
    optional = field.name not in required
    if isinstance(dtype, T.ArrayType):
        item = {"type": _CONNECT_TYPES[type(dtype.elementType)], "optional": True}
        return {"type": "array", "items": item, "optional": optional, "field": field.name}
    out = {"type": _CONNECT_TYPES[type(dtype)], "optional": optional, "field": field.name}
    if isinstance(dtype, T.TimestampType):
        out.update({"name": TIMESTAMP_LOGICAL, "version": 1})
    return out


def envelope_schema(schema: T.StructType, name: str = STATUS_SCHEMA_NAME, required=("id_str",)) -> str:
    """The ``schema`` member of an envelope for rows of ``schema``, as JSON text."""
    fields = [_field_schema(f, set(required)) for f in schema.fields]
    return json.dumps({"type": "struct", "fields": fields, "optional": False, "name": name}, separators=(",", ":"))


def _payload_column(df: DataFrame, columns: list[str]) -> Column:
    parts = []
    for c in columns:
        if isinstance(df.schema[c].dataType, T.TimestampType):
            parts.append(F.unix_millis(F.col(c)).alias(c))
        else:
            parts.append(F.col(c))
    return F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})


def envelope_column(df: DataFrame, columns: list[str], name: str = STATUS_SCHEMA_NAME, required=("id_str",)) -> Column:
    """A self-describing JSON message of ``columns``: schema and payload.

    Nulls are written as JSON ``null`` and timestamps as epoch milliseconds.
    """
    schema_text = envelope_schema(T.StructType([df.schema[c] for c in columns]), name, required)
    return F.concat(F.lit('{"schema":' + schema_text + ',"payload":'), _payload_column(df, columns), F.lit("}"))


def encode_envelopes(rows: DataFrame, columns: list[str], keep: list[str], name: str = STATUS_SCHEMA_NAME) -> DataFrame:
    """``keep`` columns plus ``message``, the envelope of ``columns``."""
    return rows.select(*keep, envelope_column(rows, columns, name).alias("message"))


def decode_envelopes(messages: DataFrame, schema: T.StructType, message_col: str = "message") -> DataFrame:
    """Rows back from envelope messages, typed by ``schema`` (the encoded one).

    Timestamps travel as epoch milliseconds and come back as timestamps.
    """
    wire = T.StructType([
        T.StructField(f.name, T.LongType() if isinstance(f.dataType, T.TimestampType) else f.dataType)
        for f in schema.fields
    ])
    decoded = messages.withColumn("_p", F.from_json(F.col(message_col), T.StructType([T.StructField("payload", wire)]))["payload"])
    cols = [
        (F.timestamp_millis(F.col("_p")[f.name]) if isinstance(f.dataType, T.TimestampType) else F.col("_p")[f.name]).alias(f.name)
        for f in schema.fields
    ]
    return decoded.select(*[c for c in messages.columns if c != message_col], *cols)


# ---------------------------------------------------------------------------
# Connector output
# ---------------------------------------------------------------------------


def with_payload(records: DataFrame) -> DataFrame:
    """Add ``payload`` (the envelope's payload, or the bare object) and
    ``enveloped`` for strict-JSON object values."""
    parsed = with_doc(records)
    enveloped = J.has_member("doc", "$.schema") & J.has_member("doc", "$.payload")
    return parsed.withColumn("enveloped", enveloped).withColumn(
        "payload", F.when(F.col("enveloped"), J.member("doc", "$.payload")).otherwise(F.col("doc"))
    )


def _text(payload: Column, path: str) -> Column:
    return F.try_variant_get(payload, path, "string")


def decode_connect(records: DataFrame) -> DataFrame:
    """Typed status and delete rows from connector messages, enveloped or bare."""
    p = F.col("payload")
    is_status = F.col("topic") == STATUS_TOPIC
    created = F.when(is_status, F.try_variant_get(p, "$.created_at", "bigint")).otherwise(
        F.try_variant_get(p, "$.deleted_at", "bigint")
    )
    return (
        with_payload(records)
        .filter(F.col("doc").isNotNull())
        .select(
            "topic", "partition", "offset",
            F.when(is_status, F.lit("status")).when(F.col("topic") == DELETE_TOPIC, F.lit("delete")).alias("kind"),
            _text(p, "$.id_str").alias("id_str"),
            F.when(is_status, _text(p, "$.user_id")).otherwise(_text(p, "$.user_id_str")).alias("user_id"),
            F.try_variant_get(p, "$.followers_count", "bigint").alias("followers_count"),
            _text(p, "$.text").alias("text"),
            J.millis_time(created).alias("created_at"),
            _text(p, "$.lang").alias("lang"),
            F.try_variant_get(p, "$.hashtags", "array<string>").alias("hashtags"),
            F.when(F.col("enveloped"), F.try_variant_get("doc", "$.schema.version", "int")).alias("schema_version"),
        )
    )


def connect_statuses(records: DataFrame) -> DataFrame:
    """Status-topic messages with a non-empty string id, decoded, with ``as_of``."""
    p = F.col("payload")
    return (
        with_payload(records.filter(F.col("topic") == STATUS_TOPIC))
        .withColumn("id_str", J.nonempty_string_member(p, "$.id_str"))
        .filter(F.col("id_str").isNotNull())
        .select(
            "id_str",
            _text(p, "$.user_id").alias("user_id"),
            F.try_variant_get(p, "$.followers_count", "bigint").alias("followers_count"),
            _text(p, "$.text").alias("text"),
            J.millis_time(F.try_variant_get(p, "$.created_at", "bigint")).alias("created_at"),
            _text(p, "$.lang").alias("lang"),
            F.try_variant_get(p, "$.hashtags", "array<string>").alias("hashtags"),
            "timestamp", "partition", "offset",
        )
    )


STATUS_TABLE_COLUMNS = ["id_str", "user_id", "followers_count", "text", "created_at", "lang", "hashtags", "as_of"]


def latest_statuses(statuses: DataFrame) -> DataFrame:
    """One row per status id: the greatest in (timestamp, partition, offset)."""
    keep = ["user_id", "followers_count", "text", "created_at", "lang", "hashtags", "timestamp"]
    latest = latest_by(statuses, ["id_str"], ["timestamp", "partition", "offset"], keep=keep)
    return latest.withColumnRenamed("timestamp", "as_of").select(*STATUS_TABLE_COLUMNS)


def important_connect_statuses(records: DataFrame, threshold: int = 10000) -> DataFrame:
    """Status messages whose payload follower count is a JSON number above ``threshold``."""
    count = J.member("payload", "$.followers_count")
    numeric = J.json_type(count).rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$")
    return (
        with_payload(records.filter(F.col("topic") == STATUS_TOPIC))
        .select(
            "partition", "offset", _text(F.col("payload"), "$.id_str").alias("id_str"),
            F.when(numeric, F.try_variant_get(count, "$", "bigint")).alias("followers_count"), "value",
        )
        .filter(F.col("followers_count") > threshold)
    )


def schema_signature(records: DataFrame) -> DataFrame:
    """Add ``signature``: schema name, version and field names of an envelope,
    or ``bare:`` and the sorted member names of a bare object."""
    parsed = with_payload(records).filter(F.col("doc").isNotNull())
    fields = F.transform(
        F.try_variant_get("doc", "$.schema.fields", "array<variant>"),
        lambda f: F.try_variant_get(f, "$.field", "string"),
    )
    enveloped = F.concat_ws(
        ":",
        F.coalesce(F.try_variant_get("doc", "$.schema.name", "string"), F.lit("")),
        F.coalesce(F.try_variant_get("doc", "$.schema.version", "string"), F.lit("")),
        F.coalesce(F.array_join(fields, ","), F.lit("")),
    )
    bare = F.concat(F.lit("bare:"), F.array_join(F.array_sort(F.array_distinct(F.json_object_keys("value"))), ","))
    return parsed.withColumn("signature", F.when(F.col("enveloped"), enveloped).otherwise(bare))


def envelope_schema_drift(records: DataFrame) -> DataFrame:
    """Records and first/last time per (topic, message signature)."""
    return schema_signature(records).groupBy("topic", "signature").agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")
    )


def first_copies(records: DataFrame, identity: list[str]) -> DataFrame:
    """For each identity (nulls equal), the stored row lowest in (partition, offset)."""
    rest = [c for c in records.columns if c not in identity]
    picked = records.groupBy(*identity).agg(F.min_by(F.struct(*rest), F.struct("partition", "offset")).alias("_r"))
    return picked.select(*identity, *[F.col("_r")[c].alias(c) for c in rest]).select(*records.columns)


# Reference SQL (DuckDB) for dropping connector re-emits.
CONNECT_RESTART_DEDUP_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, key, value ORDER BY "partition", "offset") AS n
  FROM connect_log) WHERE n = 1
"""
