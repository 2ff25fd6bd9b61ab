"""A journal of a router's micro-batches: the routes each one follows, and when it was committed.

The journal lies beside the checkpoint. A batch notes its routes before it
writes anything. If it is repeated after a crash, it follows the routes it
noted, even if the router was restarted with others in between.
"""

from __future__ import annotations

import json
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busflow.operators.routing import Route, RouteSet
from busflow.sources.files import read_text, write_text

COMMITS = "batch long, messages long, newest_publish_us long, newest_receipt_us long, committed_us long"


def _described(routes: RouteSet, tables: dict[str, str], quarantine: str | None) -> dict:
    return {"name": routes.name, "ignore_unknown": routes.ignore_unknown, "tables": tables, "quarantine": quarantine,
            "routes": [{"event_name": r.event_name, "tag": r.tag, "table": r.table, "fields": [list(f) for f in r.fields],
                        "position": r.position, "route_id": r.route_id, "rewrites": r.preprocess is not None}
                       for r in routes.routes]}


class BatchJournal:
    def __init__(self, checkpoint: str):
        self.path = f"{checkpoint.rstrip('/')}-batches"

    def routes_for(self, spark: SparkSession, batch_id: int, routes: RouteSet, tables: dict[str, str],
                   quarantine: str | None) -> tuple[RouteSet, dict[str, str], str | None]:
        """The routes and tables that the batch follows: those it noted at its first attempt, else the given ones."""
        path = f"{self.path}/routes/{batch_id:012d}.json"
        now = _described(routes, tables, quarantine)
        try:
            noted = json.loads(read_text(spark, path) or "null")
        except json.JSONDecodeError:  # the note was cut short, so the batch had not begun
            noted = None
        if noted is None:
            write_text(spark, path, json.dumps(now))
        if noted is None or noted == json.loads(json.dumps(now)):
            return routes, tables, quarantine
        if any(r["rewrites"] for r in noted["routes"]):
            raise ValueError(f"batch {batch_id} began with other routes that rewrite payloads in code; finish it with those first")
        earlier = RouteSet(noted["name"], tuple(
            Route(r["event_name"], r["tag"], r["table"], tuple(tuple(f) for f in r["fields"]), r["position"], r["route_id"])
            for r in noted["routes"]), noted["ignore_unknown"])
        return earlier, noted["tables"], noted["quarantine"]

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        """Note that all rows of a batch are in their tables, and how new its messages were."""
        times = [F.max(F.unix_micros(c)) if c in batch.columns else F.lit(None) for c in ("publish_time", "received_at")]
        messages, publish, receipt = batch.agg(F.count("*"), *times).first()
        line = {"batch": batch_id, "messages": messages, "newest_publish_us": publish, "newest_receipt_us": receipt,
                "committed_us": time.time_ns() // 1000}
        write_text(batch.sparkSession, f"{self.path}/commits/{batch_id:012d}.json", json.dumps(line))

    def commits(self, spark: SparkSession) -> DataFrame:
        """One row per committed batch: ``batch, messages, newest_publish, newest_receipt, committed_at``."""
        rows = spark.read.schema(COMMITS).json(f"{self.path}/commits")
        return rows.select("batch", "messages", *[F.timestamp_micros(f"{c}_us").alias(c) for c in ("newest_publish", "newest_receipt")],
                           F.timestamp_micros("committed_us").alias("committed_at"))


def batch_lag(commits: DataFrame) -> DataFrame:
    """How far each batch's commit lay behind the newest message it held: ``batch_day, newest_publish,
    committed_at, lag_ms``, where ``batch_day`` is the day of its newest receipt."""
    lag = F.floor((F.unix_micros("committed_at") - F.unix_micros("newest_publish")) / 1000).cast("long")
    return commits.select(F.to_date("newest_receipt").alias("batch_day"), "newest_publish", "committed_at", lag.alias("lag_ms"))
