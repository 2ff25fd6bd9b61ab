"""Collapse at-least-once deliveries to one row per message.

A message may be delivered several times (higher ``delivery_attempt``), and a
delivery may be landed twice as identical rows. Every query that counts a
message once takes the values of its first delivery: the one with the
smallest ``received_at``.

The aggregation is one hash exchange on ``message_id`` with a map-side
partial aggregate. Fixed-width columns ride in a hash aggregate; when the body
or other variable-width columns are needed they are taken with ``min_by`` in a
sort-based aggregate, which spills instead of holding groups in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FIXED_WIDTH = {"publish_time", "received_at", "delivery_attempt"}


def first_deliveries(df: DataFrame, columns: tuple[str, ...] = ("data", "publish_time"),
                     arrival: str = "arrived_at") -> DataFrame:
    """One row per ``message_id``: the given columns of its first delivery and
    ``arrival``, the smallest ``received_at``."""
    fixed = [c for c in columns if c in _FIXED_WIDTH]
    wide = [c for c in columns if c not in _FIXED_WIDTH]
    aggs = [F.min("received_at").alias(arrival)]
    aggs += [F.min_by(c, "received_at").alias(c) for c in fixed]
    if wide:
        aggs.append(F.min_by(F.struct(*wide), "received_at").alias("_first"))
    out = df.groupBy("message_id").agg(*aggs)
    if wide:
        out = out.select("message_id", arrival, *fixed, *[F.col("_first")[c].alias(c) for c in wide])
    return out.select("message_id", *columns, arrival)


def dedupe_deliveries(deliveries: DataFrame) -> DataFrame:
    """Per message: publish time, first and last receipt, distinct deliveries and
    the highest attempt number. Identical repeated rows count once."""
    # One exchange on message_id serves both aggregation levels.
    per_receipt = (deliveries
                   .select("message_id", "received_at", "publish_time", "delivery_attempt")
                   .repartition("message_id")
                   .groupBy("message_id", "received_at")
                   .agg(F.min("publish_time").alias("publish_time"),
                        F.max("delivery_attempt").alias("max_attempt")))
    return (per_receipt.groupBy("message_id")
            .agg(F.min_by("publish_time", "received_at").alias("publish_time"),
                 F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at"),
                 F.count(F.lit(1)).alias("deliveries"),
                 F.max("max_attempt").alias("max_attempt")))
