"""Avro files of typed statuses."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

# Spark's Avro file format, named by class: the short name ``avro`` is only
# registered by the separate spark-avro package, the class ships with Spark SQL.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

TYPED_STATUS_AVRO = json.dumps({
    "type": "record", "name": "TypedStatus", "namespace": "social.feed",
    "fields": [
        {"name": "id_str", "type": "string"},
        {"name": "user_id", "type": ["null", "string"], "default": None},
        {"name": "followers_count", "type": ["null", "long"], "default": None},
        {"name": "text", "type": ["null", "string"], "default": None},
        {"name": "created_at", "type": ["null", {"type": "long", "logicalType": "timestamp-millis"}], "default": None},
    ],
})


def write_avro(rows: DataFrame, path: str, avro_schema: str = TYPED_STATUS_AVRO) -> str:
    """Write ``rows`` as Avro files with ``avro_schema``; returns ``path``."""
    rows.write.format(AVRO_FORMAT).option("avroSchema", avro_schema).mode("errorifexists").save(path)
    return path


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Read Avro files back."""
    return spark.read.format(AVRO_FORMAT).load(path)
