"""Message schemas and loading of landed tables.

A landed table is one parquet file (or folder) per table name inside a data
folder, e.g. ``<dir>/bus_messages.parquet``. Reads always pass the declared
schema, so nothing is inferred and a drifting file fails loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# One delivery of a message as a subscriber lands it.
DELIVERY_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    T.StructField("ordering_key", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("delivery_attempt", T.IntegerType()),
])

# The text topic has no ordering key.
TEXT_DELIVERY_SCHEMA = T.StructType(
    [f for f in DELIVERY_SCHEMA.fields if f.name != "ordering_key"])

# A message on a file topic: what a publisher writes and a reader scans.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    T.StructField("ordering_key", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
])

ROUTE_SPEC_SCHEMA = T.StructType([
    T.StructField("route_id", T.LongType()),
    T.StructField("route_set", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("fields", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("required", T.BooleanType()),
    ]))),
])

OUTBOX_SCHEMA = T.StructType([
    T.StructField("outbox_id", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("store", T.StringType()),
    T.StructField("qty", T.LongType()),
    T.StructField("occurred_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

ACK_SCHEMA = T.StructType([
    T.StructField("subscription", T.StringType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("ack_time", T.TimestampType()),
])

SCHEMAS = {
    "bus_messages": DELIVERY_SCHEMA,
    "text_messages": TEXT_DELIVERY_SCHEMA,
    "route_specs": ROUTE_SPEC_SCHEMA,
    "outbox_rows": OUTBOX_SCHEMA,
    "sub_acks": ACK_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
