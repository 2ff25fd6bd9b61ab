"""Changing a stopped router, replaying its quarantine and consuming in runs, on messages made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import replace

import pytest

from busflow.operators.routing import routes_from_specs
from busflow.plans import words
from busflow.session import run_dir, scratch_database
from busflow.sources.tables import DELIVERY_SCHEMA, MESSAGE_SCHEMA
from busflow.sources.topics import FileTopic
from busflow.streaming import landed
from busflow.streaming.batches import BatchJournal
from busflow.streaming.consumer import Consumer
from busflow.streaming.landed import LandedIds
from busflow.streaming.router import (
    create_router_tables,
    extend_router_tables,
    open_quarantine,
    replay_quarantine,
    router_tables_union,
    start_router,
)

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SALES = {"event_name": "sale", "tag": "sales", "table": "sales", "fields": [("qty", "bigint", True)]}
VISITS = {"event_name": "visit", "tag": "visits", "table": "visits", "fields": [("who", "string", False)]}


class Crash(RuntimeError):
    pass


def _crash_after(table):
    def written(_, tag):
        if tag == table:
            raise Crash(tag)
    return written


def _publish(spark, topic, messages):
    rows = [(i, json.dumps({"event_name": name, "payload": payload}).encode(), None, None, T0) for i, name, payload in messages]
    topic.publish(spark.createDataFrame(rows, MESSAGE_SCHEMA))


def _route(spark, topic, routes, sinks, folder, **options):
    start_router(topic.read_stream(spark), routes, sinks, f"{folder}/checkpoint", **options).awaitTermination()


def _ids(df):
    return sorted((r.tag, r.message_id) for r in df.collect())


def test_quarantine_is_replayed_once_also_after_a_crash(spark):
    database, folder = scratch_database(spark, "test_replay")
    topic, routes = FileTopic(f"{folder}/topic"), routes_from_specs([SALES, VISITS])
    sinks = create_router_tables(spark, routes, f"{folder}/tables", database=database)
    _publish(spark, topic, [("1", "sale", "{'qty': '1'}"), ("2", "sale", "{'qty': '2', 'new': 'x'}"), ("3", "sale", "{'new': (1,)}"),
                            ("4", "visit", "{'who': 'a', 'new': (1,)}"), ("5", "sale", "no literal"), ("6", "other", "")])
    _route(spark, topic, routes, sinks, folder)
    assert {r.message_id: r.error for r in open_quarantine(spark, sinks).collect()} == {
        "2": "unknown_field", "3": "unknown_field", "4": "unknown_field", "5": "not_literal"}
    mended = replace(routes, ignore_unknown=True)
    with pytest.raises(Crash):
        replay_quarantine(spark, mended, sinks, on_table_written=_crash_after("sales"))
    assert open_quarantine(spark, sinks).count() == 4  # nothing is lost
    for _ in range(2):
        replay_quarantine(spark, mended, sinks)
        assert _ids(router_tables_union(spark, routes, sinks)) == [("sales", "1"), ("sales", "2"), ("visits", "4")]
        assert {r.message_id: (r.error, r.tag) for r in open_quarantine(spark, sinks).collect()} == {
            "3": ("missing_field", "sales"), "5": ("not_literal", "sales")}


def test_unfinished_batch_keeps_the_routes_it_began_with(spark):
    database, folder = scratch_database(spark, "test_new_routes")
    topic, routes = FileTopic(f"{folder}/topic"), routes_from_specs([SALES])
    sinks = create_router_tables(spark, routes, f"{folder}/tables", database=database)
    _publish(spark, topic, [("1", "sale", "{'qty': '1'}"), ("2", "visit", "{}")])
    with pytest.raises(Exception, match="Crash"):
        _route(spark, topic, routes, sinks, folder, on_table_written=_crash_after("sales"))
    wider = SALES | {"fields": [*SALES["fields"], ("shop", "string", False)]}
    more = routes_from_specs([wider, VISITS])
    with pytest.raises(ValueError):
        extend_router_tables(spark, routes_from_specs([SALES, VISITS | {"table": "sales"}]), sinks, f"{folder}/tables", database)
    sinks = extend_router_tables(spark, more, sinks, f"{folder}/tables", database)
    _publish(spark, topic, [("2", "visit", "{}"), ("3", "visit", "{}"), ("4", "sale", "{'qty': '4', 'shop': 's'}")])
    _route(spark, topic, more, sinks, folder)
    rows = router_tables_union(spark, more, sinks)
    assert _ids(rows) == [("sales", "1"), ("sales", "4"), ("visits", "3")]
    assert {r.message_id: r.shop for r in rows.where("tag = 'sales'").collect()} == {"1": None, "4": "s"}
    commits = BatchJournal(f"{folder}/checkpoint").commits(spark).orderBy("batch").collect()
    assert [c.messages for c in commits] == [2, 3] and commits[0].committed_at < commits[1].committed_at


def test_ids_of_many_batches_are_read_from_few_tables(spark, monkeypatch):
    monkeypatch.setattr(landed, "LOOSE_BATCHES", 3)
    ids = LandedIds(run_dir(spark, "test-landed"))
    days = ["2024-01-01 10:00:00", "2024-01-02 10:00:00", None]

    def batch(n):
        return spark.createDataFrame([(f"{n}-{d}", d) for d in days], "message_id string, publish_time string").selectExpr(
            "message_id", "cast(publish_time as timestamp) as publish_time")

    for n in range(9):
        assert ids.unseen(batch(n), n).count() == 3
        ids.record(batch(n), n)
        assert len(ids._parts(spark, "2024-01-01", n + 1)) <= 4
    assert all(ids.unseen(batch(n), 9).count() == 0 for n in range(9))
    assert ids.unseen(batch(5), 5).count() == 3  # repeated after a crash, it finds the state before it
    assert ids.noted(spark).count() == 27


def test_messages_come_again_until_they_are_acknowledged(spark):
    consumer = Consumer(run_dir(spark, "test-consumer"))

    def deliveries(*ids):
        return spark.createDataFrame([(i, b"x", None, None, T0, T0, 1) for i in ids], DELIVERY_SCHEMA)

    def fail(_):
        raise Crash

    earlier = spark.createDataFrame([("old",)], "message_id string")

    def good(received):
        return received.where("message_id != 'bad'")

    assert consumer.consume(deliveries("old", "a", "a", "bad"), good, earlier) == 1
    with pytest.raises(Crash):
        consumer.consume(deliveries("old", "a", "bad", "b"), fail, earlier)
    assert consumer.consume(deliveries("old", "a", "bad", "b", "c"), good, earlier) == 3
    assert sorted(map(tuple, consumer.history(spark).collect())) == [
        (1, "a", True), (1, "bad", False), (2, "b", False), (2, "bad", False), (3, "b", True), (3, "bad", False), (3, "c", True)]
