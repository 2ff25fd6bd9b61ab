"""Inputs shared by the ready-made queries: one row per message, route sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busflow.operators.deliveries import first_deliveries
from busflow.operators.routing import RouteSet, load_route_set
from busflow.sources.tables import load_table


def messages(spark: SparkSession, data_dir: str, table: str = "bus_messages",
             columns: tuple[str, ...] = ("data", "publish_time"), since=None) -> DataFrame:
    """One row per message_id of a landed topic, from its first delivery.

    With ``since``, only messages published then or later; all deliveries of a
    message share their publish time, so the rest is never shuffled.
    """
    deliveries = load_table(spark, data_dir, table)
    if since is not None:
        deliveries = deliveries.where(F.col("publish_time") >= F.lit(since))
    return first_deliveries(deliveries, columns)


def route_set(spark: SparkSession, data_dir: str, name: str) -> RouteSet:
    return load_route_set(load_table(spark, data_dir, "route_specs"), name)
