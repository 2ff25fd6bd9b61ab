"""Route past messages again, in batch, and replace the rows that they already have.

A plain table can't replace single rows, so a backfill works in two recorded steps:

1. It writes the new rows, and a copy without the old rows of every partition that
   holds some, to folders of its own. No table changes.
2. It notes which partition goes to which folder, then points the tables there.

A crash in step 1 changes nothing. A crash in step 2 leaves the note, and the next
backfill with the same folder first finishes it. Only partitions with affected rows
are rewritten. Files that no partition points to any more are left to the owner.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busflow.operators.router import delivered_rows, quarantined, route_outcomes
from busflow.operators.routing import RouteSet
from busflow.session import materialize
from busflow.sources.files import file_status, list_names, read_text, write_text
from busflow.sources.sinks import BATCH_COL, MESSAGE_ID_COL, WRITER_COL, fitted, point_partition
from busflow.streaming.landed import LandedIds
from busflow.streaming.router import RouterSinks, check_router, writer_id


def _without(spark: SparkSession, table: str, ids: DataFrame, id_col: str, folder: str) -> list[list]:
    """Write the partitions of ``table`` that hold rows of ``ids`` without those rows.

    Returns ``[table, writer, batch, folder]`` for each; the folder is None if nothing is left.
    """
    ids = ids.select(F.col("message_id").alias(id_col))
    stored = spark.table(table).where(F.col(WRITER_COL).isNotNull())
    batches = defaultdict(list)
    for writer, batch in stored.join(ids, id_col, "left_semi").select(WRITER_COL, BATCH_COL).distinct().collect():
        batches[writer].append(batch)
    if not batches:
        return []
    touched = reduce(lambda a, b: a | b, [(F.col(WRITER_COL) == w) & F.col(BATCH_COL).isin(b) for w, b in batches.items()])
    stored.where(touched).join(ids, id_col, "left_anti").write.partitionBy(WRITER_COL, BATCH_COL).parquet(folder)
    moves = []
    for writer, numbers in batches.items():
        left = set(list_names(spark, f"{folder}/{WRITER_COL}={writer}"))
        moves += [[table, writer, n, f"{folder}/{WRITER_COL}={writer}/{BATCH_COL}={n}" if f"{BATCH_COL}={n}" in left else None]
                  for n in numbers]
    return moves


def _finish(spark: SparkSession, plans: str, number: int, on_switched: Callable[[str], None] | None = None) -> None:
    """Point the tables to the folders that a backfill noted; doing so again changes nothing."""
    try:
        moves = json.loads(read_text(spark, f"{plans}/{number}.json"))
    except json.JSONDecodeError:  # the note was cut short, so no table had changed
        moves = []
    for table, writer, batch, folder in moves:
        point_partition(spark, table, {WRITER_COL: writer, BATCH_COL: batch}, folder)
        if on_switched:
            on_switched(table)
    write_text(spark, f"{plans}/{number}.done", "")


def backfill_routes(messages: DataFrame, routes: RouteSet, sinks: RouterSinks, since: datetime, folder: str,
                    fan_out: bool = False, checkpoint: str | None = None,
                    on_switched: Callable[[str], None] | None = None) -> str:
    """Route the messages published at or after ``since`` and replace the rows they have, quarantined ones included.

    ``messages`` holds one row per message (``message_id, data, publish_time``).
    ``folder`` keeps the backfill's files and notes. Stop the live router first and
    give its ``checkpoint``: messages that it has not routed yet are then left to it.
    ``on_switched(table)`` is called after each changed partition. Returns the
    name under which the new rows are written.
    """
    spark = messages.sparkSession
    check_router(spark, routes, sinks)
    plans, writer = f"{folder}/plans", writer_id(folder)
    noted = [int(n.removesuffix(".json")) for n in list_names(spark, plans) if n.endswith(".json")]
    for earlier in noted:
        if not file_status(spark, f"{plans}/{earlier}.done"):
            _finish(spark, plans, earlier)
    number = max(noted, default=0) + 1

    selected = messages.where(F.col("publish_time") >= F.lit(since))
    if checkpoint:
        selected = selected.join(LandedIds(checkpoint).noted(spark).select("message_id"), "message_id", "left_semi")
    ids = materialize(selected.select("message_id"), "backfilled-ids")
    outcomes = materialize(route_outcomes(selected, routes, fan_out=fan_out)
                           .select("message_id", "publish_time", "data", "error", "conform_error", "error_tag", "conformed"),
                           "backfilled")
    rows = delivered_rows(outcomes).withColumn(MESSAGE_ID_COL, F.col("message_id"))
    targets = [(sinks.tables[tag], MESSAGE_ID_COL, rows.where(F.col("tag") == F.lit(tag))) for tag in routes.tags]
    if sinks.quarantine:
        targets.append((sinks.quarantine, "message_id", quarantined(outcomes)))
    stage, moves = f"{folder}/{uuid.uuid4().hex}", []
    for table, id_col, new in targets:
        moves += _without(spark, table, ids, id_col, f"{stage}/{table}/kept")
        fitted(new, table).write.parquet(f"{stage}/{table}/new")
        moves.append([table, writer, number, f"{stage}/{table}/new"])
    write_text(spark, f"{plans}/{number}.json", json.dumps(moves))
    _finish(spark, plans, number, on_switched)
    return writer
