"""Routing past messages again replaces the rows they have, also after a crash."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from busflow.operators.router import delivered_rows, route_outcomes
from busflow.plans.common import messages, route_set
from busflow.session import scratch_database
from busflow.sources.topics import LandedTopic
from busflow.streaming.backfill import backfill_routes
from busflow.streaming.router import create_router_tables, open_quarantine, router_tables_union, start_router
from tests.conftest import sf_dir

UTC = dt.timezone.utc


class Crash(RuntimeError):
    pass


def test_backfill_replaces_the_rows_of_the_live_router(spark):
    d = sf_dir("sf0.001")
    routes = route_set(spark, d, "main").validate()
    database, folder = scratch_database(spark, "test_backfill")
    sinks = create_router_tables(spark, routes, f"{folder}/tables", database=database)
    start_router(LandedTopic(d, "bus_messages").read_stream(spark), routes, sinks, f"{folder}/ckpt").awaitTermination()

    def state():
        return (Counter(map(str, router_tables_union(spark, routes, sinks).collect())),
                Counter(map(str, open_quarantine(spark, sinks).collect())))

    live = state()
    assert live[0] and live[1]
    since = dt.datetime(2026, 3, 5, tzinfo=UTC)
    msgs = messages(spark, d).drop("arrived_at")

    def crash(table):
        if table.endswith("pings"):
            raise Crash(table)

    with pytest.raises(Crash):
        backfill_routes(msgs, routes, sinks, since, f"{folder}/backfill", on_switched=crash)
    for checkpoint in (None, f"{folder}/ckpt"):
        backfill_routes(msgs, routes, sinks, since, f"{folder}/backfill", checkpoint=checkpoint)
        assert state() == live
    # Mended routes change the rows of the messages routed again, and no others.
    mended = replace(routes, ignore_unknown=True)
    writer = backfill_routes(msgs, mended, sinks, since, f"{folder}/mended")
    want = Counter(map(str, delivered_rows(route_outcomes(msgs.where(F.col("publish_time") >= F.lit(since)), mended))
                       .select("tag", "message_id", *routes.union_schema().names).collect()))
    assert Counter(map(str, router_tables_union(spark, routes, sinks, writer=writer).collect())) == want
    assert sum(state()[0].values()) > sum(live[0].values()) and not live[0] - state()[0]
    # Messages that the router has not routed yet are left to it.
    before = state()
    backfill_routes(msgs, routes, sinks, since, f"{folder}/early", checkpoint=f"{folder}/no-router")
    assert state() == before
