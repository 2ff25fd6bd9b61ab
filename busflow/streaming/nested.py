"""Route messages whose payload holds a list of rows into two tables: one row per message, one per list element."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from busflow.operators.router import delivered_rows, quarantined, route_outcomes
from busflow.operators.routing import RouteSet
from busflow.sources.sinks import MESSAGE_ID_COL, require_table, write_unit
from busflow.streaming.landed import LandedIds
from busflow.streaming.router import writer_id


@dataclass(frozen=True)
class NestedTables:
    """Two existing tables and the SQL expressions of their columns, over the route's fields.

    In ``child`` columns, ``element`` names one element of the list field ``each``.
    """

    parent_table: str
    parent: dict[str, str]
    child_table: str
    child: dict[str, str]
    quarantine: str
    each: str
    element: str


def start_nested_router(deliveries: DataFrame, routes: RouteSet, tables: NestedTables, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Start the router on a stream of messages; both tables are written from one read of each batch.

    A message counts once. A payload that can't be converted as a whole is quarantined and adds to neither table.
    """
    for name in (tables.parent_table, tables.child_table, tables.quarantine):
        require_table(deliveries.sparkSession, name)
    routes.validate()
    landed, writer = LandedIds(checkpoint), writer_id(checkpoint)

    def columns(expressions: dict[str, str]):
        return [F.expr(e).alias(name) for name, e in expressions.items()] + [F.col("message_id").alias(MESSAGE_ID_COL)]

    def run(batch: DataFrame, batch_id: int) -> None:
        new = landed.unseen(batch, batch_id)
        outcomes = route_outcomes(new, routes).persist()
        try:
            rows = delivered_rows(outcomes)
            write_unit(rows.select(*columns(tables.parent)), tables.parent_table, writer, batch_id)
            write_unit(rows.withColumn(tables.element, F.explode(tables.each)).select(*columns(tables.child)),
                       tables.child_table, writer, batch_id)
            write_unit(quarantined(outcomes), tables.quarantine, writer, batch_id)
            landed.record(new, batch_id)
        finally:
            outcomes.unpersist()

    return (deliveries.select("message_id", "data", "publish_time").writeStream.foreachBatch(run)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())
