"""Publishing rows as envelopes, and the queries that run the drain and publish jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from busflow.functions.literals import payload_fields_of
from busflow.functions.render import envelope_body, render_payload, timestamp_text
from busflow.operators.router import delivered_rows, route_outcomes
from busflow.plans.common import route_set
from busflow.plans.delivery import DRAIN_CUTS
from busflow.session import run_dir, scratch_database
from busflow.sources.sinks import BATCH_COL, create_table, read_rows
from busflow.sources.tables import DELIVERY_SCHEMA, load_table
from busflow.sources.topics import FileTopic, as_messages
from busflow.streaming.drain import DrainJob, create_ack_log, drain
from busflow.streaming.landed import LandedIds
from busflow.streaming.wordcount import count_backlog, published_counts

OUTBOX_FIELDS = ("store", "qty", "at", "note")


def outbox_payload(fields: tuple[str, ...] = OUTBOX_FIELDS):
    """Payload of an outbox row: every non-NULL value as a quoted Python string."""
    values = {"store": F.col("store"), "qty": F.col("qty").cast("string"),
              "at": timestamp_text(F.col("occurred_at")), "note": F.col("note")}
    return render_payload([(f, values[f]) for f in fields])


def envelopes_of(rows: DataFrame, payload, name_col: str = "event_name") -> DataFrame:
    """``event_name, payload, body`` for rows with a name; the payload is rendered once."""
    return (rows.where(F.col(name_col).isNotNull())
            .withColumn("payload", payload)
            .withColumn("body", envelope_body(F.col(name_col), F.col("payload"))))


def publish_outbox(outbox: DataFrame, topic: FileTopic, fields: tuple[str, ...] = OUTBOX_FIELDS,
                   quarantine: str | None = None) -> None:
    """Publish outbox rows to a topic; the outbox id becomes the message id.

    Rows without an event name can't be published; with ``quarantine`` they are added to that folder.
    """
    env = envelopes_of(outbox, outbox_payload(fields))
    topic.publish(env.select(F.col("outbox_id").cast("string").alias("message_id"),
                             F.col("body").alias("data"),
                             F.col("created_at").alias("publish_time")))
    if quarantine:
        (outbox.where(F.col("event_name").isNull()).withColumn("error", F.lit("no_event_name"))
         .write.mode("append").parquet(quarantine))


def relay_outbox(outbox: DataFrame, folder: str, run: int, after_publish: Callable[[], None] | None = None) -> None:
    """Publish the rows of a growing outbox that no earlier run has published, each exactly once.

    A run writes its messages to a part of the topic ``folder/topic`` that is its own, and then notes
    their ids. A run that failed is repeated under the same number and replaces what it wrote before.
    Rows without an event name are quarantined in ``folder/quarantine`` the same way.
    ``after_publish`` is called between publishing and noting.
    """
    done = LandedIds(f"{folder}/relay")
    new = done.unseen(outbox.withColumn("message_id", F.col("outbox_id").cast("string"))
                      .withColumn("publish_time", F.col("created_at")), run).persist()
    try:
        env = envelopes_of(new, outbox_payload())
        (as_messages(env.select("message_id", F.col("body").alias("data"), "publish_time"))
         .write.mode("overwrite").parquet(f"{folder}/topic/run={run}"))
        (new.where(F.col("event_name").isNull()).select(*outbox.columns, F.lit("no_event_name").alias("error"))
         .write.mode("overwrite").parquet(f"{folder}/quarantine/run={run}"))
        if after_publish:
            after_publish()
        done.record(new, run)
    finally:
        new.unpersist()


def published_envelopes(published: DataFrame) -> DataFrame:
    """Messages of an outbox topic with ``outbox_id``, ``event_name`` and ``payload`` read from the body."""
    return (published.withColumn("envelope", F.from_json(F.decode("data", "UTF-8"), "event_name string, payload string"))
            .select("*", F.col("message_id").cast("long").alias("outbox_id"), "envelope.*").drop("envelope"))


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox to a fresh topic; its messages read back as id, name, payload and body."""
    folder = run_dir(spark, "publish-events")
    topic = FileTopic(f"{folder}/topic")
    publish_outbox(load_table(spark, data_dir, "outbox_rows"), topic, quarantine=f"{folder}/quarantine")
    return published_envelopes(topic.read(spark)).select("outbox_id", "event_name", "payload",
                                                         F.col("data").alias("body"))


def published_notes_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words of the notes inside published envelopes, straight from the stream of envelopes."""
    folder = run_dir(spark, "notes-word-count")
    topic = FileTopic(f"{folder}/topic")
    publish_outbox(load_table(spark, data_dir, "outbox_rows"), topic, quarantine=f"{folder}/unpublished")
    fields = published_envelopes(topic.read_stream(spark)).withColumn("fields", payload_fields_of(F.col("payload"))["fields"])
    note = F.get(F.filter("fields", lambda f: (f["field"] == "note") & (f["kind"] == "str")), F.lit(0))["value"]
    notes = fields.select("message_id", F.encode(F.coalesce(note, F.lit("")), "UTF-8").alias("data"), "publish_time")
    return published_counts(spark, count_backlog(spark, notes, folder).output)


def publish_then_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish outbox rows (store, qty, at) to a fresh topic, then route them with
    the single checkouts route; returns the typed rows."""
    topic = FileTopic(run_dir(spark, "outbox-topic"))
    publish_outbox(load_table(spark, data_dir, "outbox_rows"), topic, ("store", "qty", "at"))
    routes = route_set(spark, data_dir, "single").validate()
    msgs = topic.read(spark).select("message_id", "data", "publish_time")
    rows = delivered_rows(route_outcomes(msgs, routes))
    return rows.select("store", "qty", "at")


# ---------------------------------------------------------------- drains

def _drain_setup(spark: SparkSession, name: str, columns: list[T.StructField]) -> DrainJob:
    database, folder = scratch_database(spark, name)
    table = f"{database}.landed"
    create_table(spark, table, T.StructType(columns), f"{folder}/landed")
    ack_log = f"{database}.acks"
    create_ack_log(spark, ack_log, f"{folder}/acks")
    return DrainJob(subscription="router-main", table=table, ack_log=ack_log)


def drain_subscription_job(spark: SparkSession, data_dir: str, subscription: str = "router-main") -> DataFrame:
    """Run the drain job into a fresh table and return what it landed."""
    fields = {f.name: f for f in DELIVERY_SCHEMA.fields}
    job = _drain_setup(spark, "drain", [fields[c] for c in ("message_id", "data", "attributes", "publish_time")])
    job = DrainJob(subscription, job.table, job.ack_log)
    drain(spark, job, load_table(spark, data_dir, "bus_messages"), load_table(spark, data_dir, "sub_acks"))
    return read_rows(spark, job.table)


def incremental_drain(spark: SparkSession, data_dir: str, subscription: str = "router-main") -> DataFrame:
    """Drain the subscription three times as its backlog grows (arrival cut
    times), into one table; returns each landed message with its run."""
    job = _drain_setup(spark, "incremental_drain", [T.StructField("message_id", T.StringType())])
    job = DrainJob(subscription, job.table, job.ack_log)
    deliveries = load_table(spark, data_dir, "bus_messages")
    acks = load_table(spark, data_dir, "sub_acks")
    for cut in (*DRAIN_CUTS, None):
        drain(spark, job, deliveries, acks, received_before=cut)
    return spark.table(job.table).select("message_id", F.col(BATCH_COL).cast("int").alias("run"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

PUBLISHED_NOTES_WORD_COUNT_SQL = """
SELECT make_timestamp(epoch_us(created_at) // 15000000 * 15000000) AS window_start, word, count(*) AS n
FROM (SELECT created_at, unnest(regexp_extract_all(note, '[A-Za-z0-9_'']+')) AS word
      FROM outbox_rows WHERE event_name IS NOT NULL)
GROUP BY 1, 2
"""

DRAIN_SUBSCRIPTION_SQL = """
WITH first AS (SELECT * FROM bus_messages
               QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at) = 1)
SELECT message_id, data, attributes, make_timestamp(epoch_us(publish_time)) AS publish_time
FROM first
WHERE message_id NOT IN (SELECT message_id FROM sub_acks WHERE subscription = 'router-main')
"""

INCREMENTAL_DRAIN_SQL = """
WITH first AS (SELECT message_id, min(received_at) AS arrived_at FROM bus_messages GROUP BY message_id)
SELECT message_id,
       CAST(CASE WHEN arrived_at < TIMESTAMPTZ '2026-03-04 00:00:00+00' THEN 1
                 WHEN arrived_at < TIMESTAMPTZ '2026-03-07 00:00:00+00' THEN 2 ELSE 3 END AS INTEGER) AS run
FROM first
WHERE message_id NOT IN (SELECT message_id FROM sub_acks WHERE subscription = 'router-main')
"""
