"""Streaming jobs: window closing, late data, restarts, replays and refusals."""

from __future__ import annotations

import datetime as dt
import re
import uuid

import pytest
from pyspark.sql import types as T

from busflow.operators.routing import routes_from_specs
from busflow.plans.routing import event_router
from busflow.plans.words import windowed_word_count, word_frequencies
from busflow.session import run_dir, scratch_database
from busflow.sources.sinks import create_table, read_rows
from busflow.sources.tables import MESSAGE_SCHEMA, TEXT_DELIVERY_SCHEMA, load_table
from busflow.sources.topics import FileTopic, LandedTopic, Subscription
from busflow.streaming.drain import start_drain
from busflow.streaming.router import (
    RouterSinks,
    create_router_tables,
    router_tables_union,
    start_router,
)
from tests.conftest import sf_dir

UTC = dt.timezone.utc


def _msgs(spark, items):
    """Made-up text messages for the test: (publish time, text) pairs."""
    rows = [(str(uuid.uuid4()), text.encode("utf-8"), None, None, ts) for ts, text in items]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _run(queries):
    for q in queries:
        q.awaitTermination()


def test_tables_of_one_file_and_of_several_stream_the_same_rows(spark):
    folder = run_dir(spark, "test-folder-tables")
    for name in ("bus_messages", "text_messages"):
        load_table(spark, sf_dir("sf0.001"), name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    load_table(spark, sf_dir("sf0.001"), "route_specs").write.parquet(f"{folder}/route_specs.parquet")
    for query in (event_router, windowed_word_count):
        split, whole = (sorted(map(str, query(spark, d).collect())) for d in (folder, sf_dir("sf0.001")))
        assert split and split == whole
    with pytest.raises(FileNotFoundError):
        LandedTopic(folder, "no_such_table").read_stream(spark)


def test_drain_publish_drain_again(spark):
    folder = run_dir(spark, "test-drain")
    database, _ = scratch_database(spark, "test_drain")
    topic = FileTopic(f"{folder}/topic")
    schema = T.StructType([f for f in MESSAGE_SCHEMA.fields])
    create_table(spark, f"{database}.landed", schema, f"{folder}/landed")
    create_table(spark, f"{database}.other", schema, f"{folder}/other")
    t0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    sub = Subscription("main", topic, f"{folder}/sub-main")

    topic.publish(_msgs(spark, [(t0, f"m{i}") for i in range(5)]))
    start_drain(sub, f"{database}.landed").awaitTermination()
    assert read_rows(spark, f"{database}.landed").count() == 5
    start_drain(sub, f"{database}.landed").awaitTermination()
    assert read_rows(spark, f"{database}.landed").count() == 5
    topic.publish(_msgs(spark, [(t0, f"n{i}") for i in range(3)]))
    start_drain(sub, f"{database}.landed").awaitTermination()
    assert read_rows(spark, f"{database}.landed").count() == 8
    # A second subscription has its own position.
    start_drain(Subscription("audit", topic, f"{folder}/sub-audit"), f"{database}.other").awaitTermination()
    assert read_rows(spark, f"{database}.other").count() == 8


def test_missing_table_is_refused(spark):
    folder = run_dir(spark, "test-missing")
    sub = Subscription("main", FileTopic(f"{folder}/topic"), f"{folder}/sub")
    with pytest.raises(ValueError):
        start_drain(sub, "no_such_database_table")


def test_topic_writers_do_not_mix(spark):
    folder = run_dir(spark, "test-writers")
    owned = FileTopic(f"{folder}/owned")
    src = FileTopic(f"{folder}/src")
    src.publish(_msgs(spark, [(dt.datetime(2024, 1, 1, tzinfo=UTC), "x")]))
    q = owned.stream_writer(src.read_stream(spark), f"{folder}/ckpt").trigger(availableNow=True).start()
    q.awaitTermination()
    with pytest.raises(ValueError):
        owned.publish(_msgs(spark, [(dt.datetime(2024, 1, 1, tzinfo=UTC), "y")]))
    with pytest.raises(ValueError):
        src.stream_writer(owned.read_stream(spark), f"{folder}/ckpt2")


def _fields():
    return [("a", "string", False)]


def test_router_refuses_invalid_route_sets_and_missing_tables(spark):
    database, folder = scratch_database(spark, "test_router_refusals")
    shared = routes_from_specs([
        {"event_name": "x", "tag": "t1", "table": "same", "fields": _fields()},
        {"event_name": "y", "tag": "t2", "table": "same", "fields": _fields()}])
    split = routes_from_specs([
        {"event_name": "x", "tag": "t", "table": "one", "fields": _fields()},
        {"event_name": "x", "tag": "t", "table": "two", "fields": _fields()}])
    with pytest.raises(ValueError, match="table_with_two_tags"):
        shared.validate()
    with pytest.raises(ValueError, match="tag_on_two_tables"):
        split.validate()
    good = routes_from_specs([{"event_name": "x", "tag": "t", "table": "t", "fields": _fields()}])
    topic = FileTopic(f"{folder}/topic")
    topic.publish(_msgs(spark, [(dt.datetime(2024, 1, 1, tzinfo=UTC), "{}")]))
    with pytest.raises(ValueError, match="does not exist"):
        start_router(topic.read_stream(spark), good, RouterSinks({"t": f"{database}.missing"}), f"{folder}/c")


def test_router_restart_and_new_checkpoint_keep_rows(spark):
    d = sf_dir("sf0.001")
    from busflow.plans.common import route_set
    routes = route_set(spark, d, "main").validate()
    database, folder = scratch_database(spark, "test_router_restart")
    sinks = create_router_tables(spark, routes, f"{folder}/tables", database=database)
    source = LandedTopic(d, "bus_messages")

    class Crash(RuntimeError):
        pass

    def crash(batch_id, tag):
        if tag == "pings":
            raise Crash(tag)

    q = start_router(source.read_stream(spark), routes, sinks, f"{folder}/ckpt", on_table_written=crash)
    with pytest.raises(Exception):
        q.awaitTermination()
    start_router(source.read_stream(spark), routes, sinks, f"{folder}/ckpt").awaitTermination()
    expected = event_router(spark, d)
    got = router_tables_union(spark, routes, sinks)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    # A new checkpoint on the same tables adds its own rows and keeps the old ones.
    start_router(source.read_stream(spark), routes, sinks, f"{folder}/ckpt-new").awaitTermination()
    assert router_tables_union(spark, routes, sinks).count() == 2 * expected.count()


def _message(spark, topic, message_id, time, text):
    topic.publish(spark.createDataFrame([(message_id, text.encode(), None, None, time)], MESSAGE_SCHEMA))


def test_a_very_old_message_lands_once(spark):
    database, folder = scratch_database(spark, "old_message")
    topic = FileTopic(f"{folder}/in")
    sub = Subscription("s", topic, f"{folder}/sub")
    create_table(spark, f"{database}.landed", T.StructType(list(MESSAGE_SCHEMA.fields)), f"{folder}/landed")
    # Made-up messages: the second is a month older than the first, then both come again.
    for message_id, month in (("1", 3), ("2", 2), ("1", 3), ("2", 2)):
        _message(spark, topic, message_id, dt.datetime(2024, month, 1, tzinfo=UTC), "x")
        start_drain(sub, f"{database}.landed").awaitTermination()
    assert sorted(r.message_id for r in spark.table(f"{database}.landed").collect()) == ["1", "2"]


def test_word_frequencies_shuffle_words_not_their_messages(spark, capsys):
    folder = run_dir(spark, "test-frequencies")
    at = dt.datetime(2024, 1, 1, tzinfo=UTC)
    # Made-up messages; the last one is no UTF-8.
    rows = [("1", b"a b a", None, at, at, 1), ("2", b"a", None, at, at, 1), ("3", b"a \xff", None, at, at, 1)]
    spark.createDataFrame(rows, TEXT_DELIVERY_SCHEMA).write.parquet(f"{folder}/text_messages.parquet")
    found = word_frequencies(spark, folder)
    assert sorted(map(tuple, found.collect())) == [("a", 3, 2), ("b", 1, 1)]
    found.explain("formatted")
    assert not re.search(r"Keys \[2\]: \[(word|message_id)", capsys.readouterr().out)
