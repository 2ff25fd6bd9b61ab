"""Queries that apply user functions to every delivery of the envelope topic."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busflow.operators.udfs import flat_map_rows, map_rows
from busflow.sources.tables import load_table


def body_digest(body: bytes) -> str:
    """A user's one-to-one function: hex SHA-256 of a message body."""
    return hashlib.sha256(bytes(body)).hexdigest()


def map_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery with the digest of its body, computed by a Python function."""
    deliveries = load_table(spark, data_dir, "bus_messages").select("message_id", "received_at", "data")
    return map_rows(deliveries, body_digest, "data", out="body_sha256", return_type="string") \
        .drop("data")


# Event names the example generator splits out, with the tag of each output.
SPLIT_TAGS = {"cart checkout - 1": "checkouts", "sensor ping - 2": "pings"}


def split_envelope(row: dict):
    """A user's generator: yield ``(tag, row)`` for each recognised event of a delivery.

    Bodies that are not UTF-8 JSON objects, and unrecognised names, yield nothing.
    """
    try:
        envelope = json.loads(bytes(row["data"]).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return
    if not isinstance(envelope, dict):
        return
    tag = SPLIT_TAGS.get(envelope.get("event_name")) if isinstance(envelope.get("event_name"), str) else None
    payload = envelope.get("payload")
    if tag is not None:
        yield tag, {"message_id": row["message_id"],
                    "payload": payload if isinstance(payload, str) else None}


def flat_map_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged rows yielded by a user's generator over every delivery."""
    deliveries = load_table(spark, data_dir, "bus_messages").select("message_id", "data")
    return flat_map_rows(deliveries, split_envelope, "tag string, message_id string, payload string",
                         tag_col="tag").where(F.col("tag").isNotNull())
