"""Reports and tables that grow from the router's destination tables: devices and stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from busflow.functions.timefmt import utc_day
from busflow.plans.common import route_set
from busflow.plans.routing import MAIN, router_rows
from busflow.session import materialize, scratch_database
from busflow.sources.topics import LandedTopic
from busflow.streaming.latest import LatestRows, start_latest

SILENCE_HOURS = 24


def device_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sensor pings into a table that holds the newest ping of every device and how many it sent."""
    routes = route_set(spark, data_dir, MAIN)
    database, folder = scratch_database(spark, "device_latest")
    latest = LatestRows(f"{database}.devices", f"{folder}/devices", key="device",
                        order=("at", "publish_time", "message_id"), count="pings")
    latest.create(spark, T.StructType([*routes.schema_of("pings").fields, T.StructField("message_id", T.StringType()),
                                       T.StructField("publish_time", T.TimestampType())]))
    start_latest(LandedTopic(data_dir, "bus_messages").read_stream(spark), routes, "pings", latest,
                 f"{folder}/checkpoint").awaitTermination()
    return latest.read(spark).select("device", "at", "message_id", "reading", "ok", "pings")


def silences(pings: DataFrame) -> DataFrame:
    """Every time a device sent nothing for more than 24 hours: ``device, silent_from, silent_until``.

    ``silent_until`` is NULL while the device is still silent, measured by the newest ping of all.
    No such gap lies within one day, so only each day's first and last ping are compared, and a
    device that sends most of the pings is no larger than any other.
    """
    days = materialize(pings.groupBy("device", utc_day(F.col("at")).alias("day"))
                       .agg(F.min("at").alias("first"), F.max("at").alias("last")), "device-days")
    newest = days.agg(F.max("last")).first()[0]
    gap = F.expr(f"INTERVAL {SILENCE_HOURS} HOURS")
    following = F.lead("first").over(Window.partitionBy("device").orderBy("day"))
    return (days.select("device", F.col("last").alias("silent_from"), following.alias("silent_until"))
            .where(F.coalesce("silent_until", F.lit(newest)) > F.col("silent_from") + gap))


def device_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silences of more than 24 hours among the routed sensor pings."""
    return silences(router_rows(spark, data_dir, only_tags=["pings"]).select("device", "at"))


def store_balance_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and UTC day: quantities checked out and returned, and the balance up to that day."""
    rows = router_rows(spark, data_dir, only_tags=["checkouts", "checkouts v2", "returns"])
    returned = F.col("tag") == "returns"

    def total(which):
        return F.coalesce(F.sum(F.when(which, F.col("qty"))), F.lit(0)).cast("long")

    days = rows.groupBy("store", utc_day(F.col("at")).alias("day")).agg(
        total(~returned).alias("checked_out"), total(returned).alias("returned"))
    so_far = Window.partitionBy("store").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("balance", F.sum(F.col("checked_out") - F.col("returned")).over(so_far))
