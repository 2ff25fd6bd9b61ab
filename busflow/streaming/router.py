"""The event router as one streaming query writing one table per tag.

topic of envelopes -> dedupe deliveries -> parse -> match -> convert ->
one ``foreachBatch`` that writes every tag's rows and the quarantine.

Guarantees:

* the route set is validated (tags and tables one to one, supported types)
  and every destination table must exist before the query starts;
* a micro-batch is parsed once (persisted) and split into all tables;
* each table write overwrites the partition ``(_writer, _batch)``, so a batch
  replayed after a crash replaces its own rows and leaves rows of other writers
  untouched; ``_writer`` is derived from the checkpoint, so a new checkpoint never
  overwrites an old run's batches;
* a message is routed once, at its first delivery, by the routes in force then:
  the ids of all earlier messages, unmatched ones included, are kept by publish day;
* a stopped router may restart with other routes, or tables with more columns. A
  batch that a crash left unfinished is finished with the routes it began with.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from busflow.operators.router import delivered_rows, quarantined, route_outcomes
from busflow.operators.routing import RouteSet
from busflow.session import materialize
from busflow.sources.sinks import BATCH_COL, MESSAGE_ID_COL, WRITER_COL, create_table, require_table, write_unit
from busflow.streaming.batches import BatchJournal
from busflow.streaming.landed import LandedIds


@dataclass(frozen=True)
class RouterSinks:
    """Where the router writes: one existing table per tag, plus the quarantine."""

    tables: dict[str, str]
    quarantine: str | None = None


def writer_id(checkpoint: str) -> str:
    return hashlib.sha256(checkpoint.encode("utf-8")).hexdigest()[:16]


def check_router(spark: SparkSession, routes: RouteSet, sinks: RouterSinks) -> None:
    """Refuse to start with an invalid route set or a missing table."""
    routes.validate()
    for tag in routes.tags:
        if tag not in sinks.tables:
            raise ValueError(f"no destination table for tag {tag!r}")
    if len({sinks.tables[t] for t in routes.tags}) != len(routes.tags):
        raise ValueError("tags and destination tables must map one to one")
    for name in sinks.tables.values():
        require_table(spark, name)
    if sinks.quarantine:
        require_table(spark, sinks.quarantine)


def write_routes(batch: DataFrame, batch_id: int, routes: RouteSet, sinks: RouterSinks,
                 writer: str, fan_out: bool = False,
                 on_table_written: Callable[[int, str], None] | None = None) -> None:
    """Route one batch of messages into every tag's table and the quarantine.

    The outcomes are persisted once, then each tag is one filter and one
    replay-safe partition write; used as the router's ``foreachBatch`` body.
    """
    outcomes = route_outcomes(batch, routes, fan_out=fan_out).persist()
    try:
        rows = delivered_rows(outcomes)
        for tag in routes.tags:
            table = sinks.tables[tag]
            fields = routes.schema_of(tag).names
            tagged = rows.where(F.col("tag") == F.lit(tag))
            write_unit(tagged.select(*fields, F.col("message_id").alias(MESSAGE_ID_COL)),
                       table, writer, batch_id)
            if on_table_written:
                on_table_written(batch_id, tag)
        if sinks.quarantine:
            write_unit(quarantined(outcomes), sinks.quarantine, writer, batch_id)
    finally:
        outcomes.unpersist()


def start_router(deliveries: DataFrame, routes: RouteSet, sinks: RouterSinks, checkpoint: str,
                 fan_out: bool = False, trigger: dict | None = None,
                 dedupe: bool = True,
                 on_table_written: Callable[[int, str], None] | None = None) -> StreamingQuery:
    """Start the router on a stream of deliveries (or messages).

    ``trigger`` is passed to ``DataStreamWriter.trigger``; the default drains
    the available backlog and stops (``availableNow``). A message is routed
    once however late it or its redeliveries arrive; ``dedupe=False`` skips
    that for topics whose ids are already unique.
    ``on_table_written(batch_id, tag)`` is called after each table write.
    """
    spark = deliveries.sparkSession
    check_router(spark, routes, sinks)
    writer = writer_id(checkpoint)
    landed, journal = LandedIds(checkpoint), BatchJournal(checkpoint)

    def run(batch: DataFrame, batch_id: int) -> None:
        own_routes, tables, quarantine = journal.routes_for(spark, batch_id, routes, sinks.tables, sinks.quarantine)
        own_sinks = RouterSinks(tables, quarantine)
        if dedupe:
            new = landed.unseen(batch.select("message_id", "data", "publish_time"), batch_id).persist()
            try:
                write_routes(new, batch_id, own_routes, own_sinks, writer, fan_out, on_table_written)
                landed.record(new, batch_id)
            finally:
                new.unpersist()
        else:
            write_routes(batch, batch_id, own_routes, own_sinks, writer, fan_out, on_table_written)
        journal.commit(batch, batch_id)

    columns = [c for c in ("message_id", "data", "publish_time", "received_at") if c in deliveries.columns]
    return (deliveries.select(*columns).writeStream.foreachBatch(run)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


REPLAY = "replay"


def open_quarantine(spark: SparkSession, sinks: RouterSinks) -> DataFrame:
    """Messages that are still quarantined, with the kind of error they have now.

    A replay adds rows to the quarantine table and removes none: the latest row
    of a message holds, and one without an error says that it was delivered.
    """
    replayed = F.when(F.col(WRITER_COL) == REPLAY, F.col(BATCH_COL)).otherwise(F.lit(0))
    columns = ("error", "tag", "publish_time", "data")
    return (spark.table(sinks.quarantine).groupBy("message_id").agg(F.max_by(F.struct(*columns), replayed).alias("now"))
            .select("message_id", "now.*").where("error is not null"))


def replay_quarantine(spark: SparkSession, routes: RouteSet, sinks: RouterSinks, fan_out: bool = False,
                      on_table_written: Callable[[int, str], None] | None = None) -> int:
    """Route the quarantined messages again, e.g. with mended routes, and deliver what now converts.

    Recovered rows are added to their tables first. The quarantine's own entry
    for this replay comes last and commits it: a replay that stopped before
    is repeated under the same number and replaces its rows. Messages that fail
    again stay, under their present error. Returns the number of the replay; a
    second one with the same routes adds nothing.
    """
    check_router(spark, routes, sinks)
    last = spark.table(sinks.quarantine).where(F.col(WRITER_COL) == REPLAY).agg(F.max(BATCH_COL)).first()[0]
    number = (last or 0) + 1
    # Written first: the tables and the quarantine must see the same outcomes.
    waiting = materialize(open_quarantine(spark, sinks), "quarantined")
    outcomes = materialize(route_outcomes(waiting.select("message_id", "data", "publish_time"), routes, fan_out=fan_out)
                           .select("message_id", "publish_time", "data", "error", "conform_error", "error_tag", "conformed"),
                           "replayed")
    rows = delivered_rows(outcomes)
    for tag in routes.tags:
        write_unit(rows.where(F.col("tag") == F.lit(tag)).select(*routes.schema_of(tag).names, F.col("message_id").alias(MESSAGE_ID_COL)),
                   sinks.tables[tag], REPLAY, number)
        if on_table_written:
            on_table_written(number, tag)
    now = quarantined(outcomes).select("message_id", F.col("error").alias("new_error"), F.col("tag").alias("new_tag"))
    delivered = rows.select("message_id", F.lit(True).alias("delivered")).distinct()
    changed = (waiting.join(now, "message_id", "left").join(delivered, "message_id", "left")
               .where("delivered or new_error != error or not new_tag <=> tag and new_error is not null"))
    write_unit(changed.select("message_id", F.col("new_error").alias("error"), F.col("new_tag").alias("tag"), "publish_time",
                              F.when(F.col("new_error").isNotNull(), F.col("data")).alias("data")),
               sinks.quarantine, REPLAY, number)
    return number


def router_tables_union(spark: SparkSession, routes: RouteSet, sinks: RouterSinks, writer: str | None = None) -> DataFrame:
    """All destination tables as one DataFrame: ``tag, message_id, <union fields>``.

    With ``writer``, only the rows that this writer added.
    """
    union = routes.union_schema()
    parts = []
    for tag in routes.tags:
        table = spark.table(sinks.tables[tag])
        if writer is not None:
            table = table.where(F.col(WRITER_COL) == F.lit(writer))
        own = set(routes.schema_of(tag).names)
        parts.append(table.select(F.lit(tag).alias("tag"), F.col(MESSAGE_ID_COL).alias("message_id"),
                                  *[(F.col(f.name) if f.name in own else F.lit(None).cast(f.dataType)).alias(f.name)
                                    for f in union.fields]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def create_router_tables(spark: SparkSession, routes: RouteSet, location: str,
                         database: str | None = None, quarantine: str | None = "quarantine") -> RouterSinks:
    """Create the destination tables of a route set (and a quarantine table)
    under ``location``; for owners provisioning a new router."""
    from pyspark.sql import types as T
    prefix = f"{database}." if database else ""
    tables = {}
    for tag in routes.tags:
        name = routes.table_of(tag)
        create_table(spark, prefix + name, routes.schema_of(tag), f"{location}/{name}", message_ids=True)
        tables[tag] = prefix + name
    qname = None
    if quarantine:
        qschema = T.StructType([T.StructField("message_id", T.StringType()),
                                T.StructField("error", T.StringType()),
                                T.StructField("tag", T.StringType()),
                                T.StructField("publish_time", T.TimestampType()),
                                T.StructField("data", T.BinaryType())])
        qname = prefix + quarantine
        create_table(spark, qname, qschema, f"{location}/{quarantine}")
    return RouterSinks(tables, qname)


def extend_router_tables(spark: SparkSession, routes: RouteSet, sinks: RouterSinks, location: str,
                         database: str | None = None) -> RouterSinks:
    """Prepare the tables of a stopped router for the routes it will restart with.

    Tables of new tags are created under ``location``. Existing tables get the
    columns they lack and keep their rows. An invalid route set is refused
    before anything changes.
    """
    routes.validate()
    new = [r for r in routes.routes if r.tag not in sinks.tables]
    for tag, name in sinks.tables.items():
        if tag in routes.tags:
            known = set(spark.table(name).columns)
            added = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in routes.schema_of(tag).fields if f.name not in known)
            if added:
                spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({added})")
    if not new:
        return sinks
    created = create_router_tables(spark, RouteSet(routes.name, tuple(new)), location, database, quarantine=None)
    return RouterSinks(sinks.tables | created.tables, sinks.quarantine)
