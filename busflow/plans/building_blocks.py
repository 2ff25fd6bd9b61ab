"""Queries that run each building block of the router, publisher and word count
on its own, over the landed tables.

They are the pieces the jobs are made of, exposed so each can be checked and
timed separately: envelope filters and tags, per-tag splits, UTF-8 encoding,
timestamp and payload rendering, envelope building, (key, 1) pairs, per-key
sums, tumbling windows, and the three sinks (table, topic, per-tag tables).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busflow.functions.envelopes import parse_envelopes
from busflow.functions.render import build_envelopes, format_timestamps
from busflow.functions.text import decode_utf8, encode_messages
from busflow.operators.router import delivered_rows, route_outcomes
from busflow.operators.routing import filter_events, route_events, split_by_tag, tag_events
from busflow.operators.windows import pair_with_one, sum_per_key, tumbling_window
from busflow.plans.common import messages, route_set
from busflow.plans.publishing import OUTBOX_FIELDS, outbox_payload, publish_outbox
from busflow.plans.words import text_messages, word_occurrences
from busflow.session import run_dir, scratch_database
from busflow.sources.sinks import create_table, read_rows, write_table
from busflow.sources.tables import load_table
from busflow.sources.topics import FileTopic
from busflow.streaming.router import create_router_tables, router_tables_union, write_routes


def _shipped_route(spark: SparkSession, data_dir: str):
    """The one route of set 'single': the router as it ships."""
    return route_set(spark, data_dir, "single").validate().routes[0]


def filter_events_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid envelopes whose name is exactly the shipped route's event name."""
    route = _shipped_route(spark, data_dir)
    env = parse_envelopes(messages(spark, data_dir))
    return filter_events(env, route.event_name).select("message_id", "event_name", "payload")


def tag_events_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same envelopes labelled with the shipped route's tag."""
    route = _shipped_route(spark, data_dir)
    env = parse_envelopes(messages(spark, data_dir))
    return tag_events(env, route.event_name, route.tag).select("message_id", "tag", "payload")


def split_by_tag_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-match routing of set 'main' split into one sub-DataFrame per tag,
    shown as their union: tag, message_id."""
    routes = route_set(spark, data_dir, "main")
    tagged = route_events(parse_envelopes(messages(spark, data_dir)), routes)
    parts = split_by_tag(tagged.select("tag", "message_id"), routes.tags)
    out = None
    for part in parts.values():
        out = part if out is None else out.unionByName(part)
    return out


def encode_messages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid UTF-8 bodies decoded to text and encoded back to message bytes."""
    msgs = messages(spark, data_dir, columns=("data",)).select(
        "message_id", decode_utf8(F.col("data")).alias("text")).where(F.col("text").isNotNull())
    return encode_messages(msgs, "text", "data").select("message_id", "data")


def format_timestamps_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbox times rendered as UTC ``YYYY-MM-DD HH:MM:SS``."""
    outbox = load_table(spark, data_dir, "outbox_rows")
    return format_timestamps(outbox, "occurred_at", "occurred_text").select(
        "outbox_id", "occurred_at", "occurred_text")


def render_payloads_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbox rows as Python dict-literal payloads."""
    outbox = load_table(spark, data_dir, "outbox_rows")
    return outbox.select("outbox_id", outbox_payload(OUTBOX_FIELDS).alias("payload"))


def build_envelopes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbox rows with a name wrapped as JSON envelope text."""
    outbox = load_table(spark, data_dir, "outbox_rows").where(F.col("event_name").isNotNull())
    rendered = outbox.withColumn("payload", outbox_payload(OUTBOX_FIELDS))
    return build_envelopes(rendered).select("outbox_id", "envelope")


def pair_with_one_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word occurrence of the text topic keyed by itself with weight 1."""
    occ = word_occurrences(text_messages(spark, data_dir), keep=("message_id", "window_start"))
    return pair_with_one(occ)


def sum_per_key_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body bytes per 15-second window and ordering key of the envelope topic."""
    msgs = messages(spark, data_dir, columns=("data", "ordering_key", "publish_time"))
    windowed = tumbling_window(msgs.withColumn("bytes", F.octet_length("data").cast("long")), "publish_time")
    sums = sum_per_key(windowed, [F.col("window.start").alias("window_start"), "ordering_key"], "bytes", "bytes")
    return sums


def tumbling_window_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15-second window of every text message."""
    msgs = messages(spark, data_dir, table="text_messages", columns=("publish_time",))
    return tumbling_window(msgs, "publish_time").select(
        "message_id", "publish_time", F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"))


def write_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shipped route's typed rows appended to an existing table, read back."""
    routes = route_set(spark, data_dir, "single").validate()
    rows = delivered_rows(route_outcomes(messages(spark, data_dir), routes))
    database, folder = scratch_database(spark, "write_table")
    name = f"{database}.{routes.routes[0].table}"
    create_table(spark, name, routes.schema_of(routes.routes[0].tag), f"{folder}/table", replay_safe=False)
    write_table(rows, name)
    return read_rows(spark, name)


def write_topic_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbox envelopes published to a fresh topic, read back as messages."""
    topic = FileTopic(run_dir(spark, "write_topic"))
    publish_outbox(load_table(spark, data_dir, "outbox_rows"), topic)
    return topic.read(spark).select("message_id", "data", "publish_time")


def write_routes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The envelope topic routed with set 'main' into one fresh table per tag in
    one batch, read back as the union of the tables."""
    routes = route_set(spark, data_dir, "main").validate()
    database, folder = scratch_database(spark, "write_routes")
    sinks = create_router_tables(spark, routes, f"{folder}/tables", database=database)
    write_routes(messages(spark, data_dir).drop("arrived_at"), 0, routes, sinks, writer="backfill")
    return router_tables_union(spark, routes, sinks)


# ---------------------------------------------------------------- reference SQL (DuckDB)

ENCODE_MESSAGES_SQL = """
WITH first AS (SELECT * FROM bus_messages
               QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at) = 1)
SELECT message_id, data FROM first WHERE try(decode(data)) IS NOT NULL
"""

FORMAT_TIMESTAMPS_SQL = """
SELECT outbox_id, make_timestamp(epoch_us(occurred_at)) AS occurred_at,
       strftime(make_timestamp(epoch_us(occurred_at)), '%Y-%m-%d %H:%M:%S') AS occurred_text
FROM outbox_rows
"""

TUMBLING_WINDOW_SQL = """
WITH first AS (SELECT * FROM text_messages
               QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at) = 1)
SELECT message_id, make_timestamp(epoch_us(publish_time)) AS publish_time,
       make_timestamp(epoch_us(publish_time) // 15000000 * 15000000) AS window_start,
       make_timestamp(epoch_us(publish_time) // 15000000 * 15000000 + 15000000) AS window_end
FROM first
"""

PAIR_WITH_ONE_SQL = """
WITH first AS (SELECT * FROM text_messages
               QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at) = 1)
SELECT message_id, make_timestamp(epoch_us(publish_time) // 15000000 * 15000000) AS window_start,
       unnest(regexp_extract_all(try(decode(data)), '[A-Za-z0-9_'']+')) AS word, CAST(1 AS BIGINT) AS one
FROM first WHERE try(decode(data)) IS NOT NULL
"""

SUM_PER_KEY_SQL = """
WITH first AS (SELECT * FROM bus_messages
               QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at) = 1)
SELECT make_timestamp(epoch_us(publish_time) // 15000000 * 15000000) AS window_start, ordering_key,
       CAST(sum(octet_length(data)) AS BIGINT) AS bytes
FROM first GROUP BY 1, 2
"""

