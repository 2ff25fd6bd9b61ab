"""Router queries over the landed envelope topic and the route definitions.

Each function takes ``(spark, data_dir)`` and returns a DataFrame; nothing is
collected except the route set, which is configuration of bounded size.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busflow.functions.envelopes import parse_envelopes
from busflow.functions.flat_payloads import fields_of, has_float, is_flat, pairs_of
from busflow.functions.literals import payload_fields_of
from busflow.functions.timefmt import hour_start, window_start
from busflow.operators.router import delivered_rows, quarantined, route_outcomes
from busflow.operators.routing import (
    RouteSet,
    fan_out_events as fan_out,
    match_routes,
    matches_of,
    route_events as first_route,
    validate_route_specs as validate_specs,
)
from busflow.plans.common import messages, route_set
from busflow.session import run_dir, scratch_database
from busflow.sources.tables import load_table
from busflow.sources.topics import LandedTopic
from busflow.streaming.backfill import backfill_routes
from busflow.streaming.router import (
    REPLAY,
    RouterSinks,
    create_router_tables,
    replay_quarantine,
    router_tables_union,
    start_router,
)

MAIN = "main"


def router_rows(spark, data_dir, set_name=MAIN, fan_out_mode=False, since=None,
                keep=("message_id",), routes: RouteSet | None = None,
                only_tags: list[str] | None = None) -> DataFrame:
    """The rows that the router delivers, computed in batch, with the columns of all its tables."""
    routes = (routes or route_set(spark, data_dir, set_name)).validate()
    msgs = messages(spark, data_dir, since=since)
    union = routes.union_schema().names
    outcomes = route_outcomes(msgs, routes, fan_out=fan_out_mode, only_tags=only_tags)
    rows = delivered_rows(outcomes, keep=keep)
    if only_tags:
        rows = rows.where(F.col("tag").isin(*only_tags))
    return rows.select("tag", *keep, *union)


def _run_router(spark: SparkSession, data_dir: str, set_name: str = MAIN,
                fan_out: bool = False) -> tuple[RouteSet, RouterSinks]:
    """Drain the landed topic with the streaming router into fresh tables.

    Messages that can't be delivered land in the quarantine table beside them.
    """
    routes = route_set(spark, data_dir, set_name).validate()
    database, folder = scratch_database(spark, "event_router")
    sinks = create_router_tables(spark, routes, f"{folder}/tables", database=database)
    start_router(LandedTopic(data_dir, "bus_messages").read_stream(spark), routes, sinks, f"{folder}/checkpoint",
                 fan_out=fan_out).awaitTermination()
    return routes, sinks


def event_router(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route set 'main' into one table per tag, first matching route wins; all rows of the tables."""
    return router_tables_union(spark, *_run_router(spark, data_dir))


def event_router_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route set 'main' into one table per tag, one row per matching route; all rows of the tables."""
    return router_tables_union(spark, *_run_router(spark, data_dir, fan_out=True))


def event_router_single_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """The router as it ships: route set 'single' (cart checkouts only) into its table."""
    return router_tables_union(spark, *_run_router(spark, data_dir, set_name="single")).drop("tag")


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the router, then route what it quarantined again, leaving out payload fields that the
    destination lacks; the rows that this recovers."""
    routes, sinks = _run_router(spark, data_dir)
    replay_quarantine(spark, replace(routes, ignore_unknown=True), sinks)
    return router_tables_union(spark, routes, sinks, writer=REPLAY)


BACKFILL_FROM = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)


def route_backfill(spark: SparkSession, data_dir: str, since: dt.datetime = BACKFILL_FROM) -> DataFrame:
    """Run the router, then route the messages published at or after ``since`` again in batch.

    The new rows replace those of the first run in its tables; returns the new rows.
    """
    routes, sinks = _run_router(spark, data_dir)
    folder = run_dir(spark, "route_backfill")
    writer = backfill_routes(messages(spark, data_dir, since=since), routes, sinks, since, folder)
    return router_tables_union(spark, routes, sinks, writer=writer)


def _outcomes(spark, data_dir, set_name=MAIN) -> DataFrame:
    routes = route_set(spark, data_dir, set_name).validate()
    return route_outcomes(messages(spark, data_dir), routes)


def quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message the 'main' router cannot deliver, with error kind and failing route."""
    return quarantined(_outcomes(spark, data_dir)).drop("data")


def payload_errors_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined messages per route tag and error kind."""
    return (quarantined(_outcomes(spark, data_dir)).where(F.col("tag").isNotNull())
            .groupBy("tag", "error").agg(F.count(F.lit(1)).alias("messages")))


def _envelopes(spark, data_dir) -> DataFrame:
    return parse_envelopes(messages(spark, data_dir))


def parse_envelopes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope outcome per message."""
    return _envelopes(spark, data_dir).select("message_id", "error", "event_name",
                                              "payload_state", "payload")


def envelope_errors_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per hour and envelope outcome."""
    env = _envelopes(spark, data_dir)
    return (env.groupBy(hour_start(F.col("publish_time")).alias("hour_start"),
                        F.coalesce("error", F.lit("ok")).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("messages")))


def event_counts_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid envelopes per 15-second window and event name, routed or not."""
    env = _envelopes(spark, data_dir).where(F.col("error").isNull())
    return (env.groupBy(window_start(F.col("publish_time")).alias("window_start"), "event_name")
            .agg(F.count(F.lit(1)).alias("messages")))


def route_events_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """First matching route of each envelope, payload unparsed."""
    routes = route_set(spark, data_dir, MAIN)
    return first_route(_envelopes(spark, data_dir), routes).select(
        "message_id", "tag", "position", "payload")


def fan_out_events_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per envelope and matching route."""
    routes = route_set(spark, data_dir, MAIN)
    return fan_out(_envelopes(spark, data_dir), routes).select("message_id", "tag", "position")


def unrouted_event_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid envelopes whose name matches no route, by name."""
    routes = route_set(spark, data_dir, MAIN)
    env = _envelopes(spark, data_dir).where(F.col("error").isNull())
    unmatched = env.where(matches_of(routes, F.col("event_name")).isNull())
    # One row per message already, so a plain count is the distinct count.
    return (unmatched.groupBy("event_name")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.min("publish_time").alias("first_publish"),
                 F.max("publish_time").alias("last_publish")))


def _payload_fields(spark, data_dir) -> DataFrame:
    """Top-level fields of first-match payloads that are strings.

    Flat payloads without float values are split by JVM expressions; the
    rest (and floats, whose text is Python's shortest repr) by the Python
    literal parser, which receives NULL for the rows already handled.
    """
    routes = route_set(spark, data_dir, MAIN)
    matched = match_routes(_envelopes(spark, data_dir), routes).where(F.col("payload_state") == "string")
    out = matched.withColumn("_pairs", F.when(is_flat(F.col("payload"), True, True),
                                              pairs_of(F.col("payload"), True, True)))
    out = out.withColumn("_fast", F.coalesce(F.col("_pairs").isNotNull() & ~has_float(F.col("_pairs")),
                                             F.lit(False)))
    out = out.withColumn("_pf", payload_fields_of(F.when(~F.col("_fast"), F.col("payload"))))
    return out.select("message_id", F.col("matches")[0]["tag"].alias("tag"),
                      F.when(F.col("_fast"), F.lit("ok")).otherwise(F.col("_pf.status")).alias("status"),
                      F.when(F.col("_fast"), fields_of(F.col("_pairs")))
                       .otherwise(F.col("_pf.fields")).alias("fields"))


def parse_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level fields of every routed payload that is a dict literal, with kinds."""
    pf = _payload_fields(spark, data_dir).where(F.col("status") == "ok")
    return pf.select("message_id", F.explode("fields").alias("f")).select(
        "message_id", "f.field", "f.kind", "f.value")


def payload_unknown_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload keys the destination schema lacks, per route tag."""
    routes = route_set(spark, data_dir, MAIN)
    known = F.create_map(*[x for r in routes.routes
                           for x in (F.lit(r.tag), F.array(*[F.lit(f[0]) for f in r.fields]))])
    pf = _payload_fields(spark, data_dir).where(F.col("status") == "ok")
    keys = pf.select("message_id", "tag", F.explode("fields.field").alias("field"))
    unknown = keys.where(~F.array_contains(F.element_at(known, F.col("tag")), F.col("field")))
    # Keys of one dict are distinct, so each message counts once per key.
    return unknown.groupBy("tag", "field").agg(F.count(F.lit(1)).alias("messages"))


def conform_rows(spark: SparkSession, data_dir: str, tag: str = "pings") -> DataFrame:
    """Payloads of one route converted to its table schema, with the failure kind."""
    routes = route_set(spark, data_dir, MAIN)
    route = next(r for r in routes.routes if r.tag == tag)
    only = RouteSet(routes.name, (route,)).validate()
    names = [f[0] for f in route.fields]
    out = route_outcomes(messages(spark, data_dir), only).where(F.col("error").isNull())
    first = F.col("conformed")[0]
    return out.select("message_id", *[first[n].alias(n) for n in names],
                      F.col("conform_error").alias("error"))


def validate_route_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-to-one check of tags and tables per route set."""
    return validate_specs(load_table(spark, data_dir, "route_specs"))


# ---------------------------------------------------------------- downstream reports

def routed_counts_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows per 15-second publish-time window and tag."""
    rows = router_rows(spark, data_dir, keep=("message_id", "publish_time"))
    return (rows.groupBy(window_start(F.col("publish_time")).alias("window_start"), "tag")
            .agg(F.count(F.lit(1)).alias("messages")))


def ping_stats_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed sensor pings per device and hour of their reading time."""
    rows = router_rows(spark, data_dir, only_tags=["pings"])
    return (rows.groupBy("device", hour_start(F.col("at")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("pings"),
                 F.count("reading").alias("readings"),
                 F.avg("reading").alias("avg_reading"),
                 F.min("reading").alias("min_reading"),
                 F.max("reading").alias("max_reading"),
                 F.count(F.when(~F.col("ok"), 1)).alias("not_ok")))


def returns_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed returns per stated reason."""
    rows = router_rows(spark, data_dir, only_tags=["returns"])
    reasons = F.when(F.size("reasons") > 0, F.col("reasons")).otherwise(F.array(F.lit(None).cast("string")))
    per = rows.select("message_id", "qty", F.explode(reasons).alias("reason"))
    # qty counts each return once per reason, even when it lists the reason twice.
    per_return = per.groupBy("reason", "message_id").agg(F.count(F.lit(1)).alias("occ"),
                                                         F.first("qty").alias("qty"))
    return per_return.groupBy("reason").agg(F.sum("occ").cast("long").alias("occurrences"),
                                            F.count(F.lit(1)).alias("returns"),
                                            F.sum("qty").cast("long").alias("qty"))


def checkout_qty_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checked-out quantity per store and 15-second publish-time window."""
    rows = router_rows(spark, data_dir, keep=("message_id", "publish_time"), only_tags=["checkouts"])
    return (rows.groupBy(window_start(F.col("publish_time")).alias("window_start"), "store")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("qty").cast("long").alias("qty")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

VALIDATE_ROUTE_SPECS_SQL = """
WITH tag_tables AS (SELECT route_set, tag, count(DISTINCT table_name) AS n FROM route_specs GROUP BY 1, 2),
table_tags AS (SELECT route_set, table_name, count(DISTINCT tag) AS n FROM route_specs GROUP BY 1, 2),
flags AS (SELECT r.route_set, count(*) AS routes,
                 (SELECT max(n) FROM tag_tables t WHERE t.route_set = r.route_set) > 1 AS tag_two,
                 (SELECT max(n) FROM table_tags t WHERE t.route_set = r.route_set) > 1 AS table_two
          FROM route_specs r GROUP BY r.route_set)
SELECT route_set, routes,
       CASE WHEN tag_two THEN 'tag_on_two_tables' WHEN table_two THEN 'table_with_two_tags' END AS problem,
       NOT (tag_two OR table_two) AS valid
FROM flags
"""


def payload_fast_path_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first-match route tag and publish hour: routed string payloads, and how
    many the JVM path converts versus the Python literal parser, to size the
    slow path before it shows in latency."""
    from busflow.functions.flat_payloads import native_shapes
    routes = route_set(spark, data_dir, MAIN).validate()
    lists, dicts = native_shapes(routes.union_schema())
    matched = match_routes(_envelopes(spark, data_dir), routes).where(F.col("payload_state") == "string")
    native = F.coalesce(is_flat(F.col("payload"), lists, dicts), F.lit(False))
    return (matched.groupBy(F.col("matches")[0]["tag"].alias("tag"),
                            hour_start(F.col("publish_time")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("payloads"),
                 F.count(F.when(native, 1)).alias("native"),
                 F.count(F.when(~native, 1)).alias("python")))
