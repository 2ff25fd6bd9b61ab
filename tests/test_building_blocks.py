"""Building-block queries: reference SQL, round trips and brute force."""

from __future__ import annotations

import ast
import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from busflow.plans import building_blocks as bb
from busflow.plans import routing
from tests import brute_router as brute
from tests.conftest import _norm, assert_same_rows, sf_dir

FOLDERS = ["sf0.01", "odd"]

SQL_CASES = [
    (bb.encode_messages_query, bb.ENCODE_MESSAGES_SQL),
    (bb.format_timestamps_query, bb.FORMAT_TIMESTAMPS_SQL),
    (bb.tumbling_window_query, bb.TUMBLING_WINDOW_SQL),
    (bb.pair_with_one_query, bb.PAIR_WITH_ONE_SQL),
    (bb.sum_per_key_query, bb.SUM_PER_KEY_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[q.__name__ for q, _ in SQL_CASES])
def test_building_blocks_match_reference_sql(spark, folder, query, sql):
    d = sf_dir(folder)
    assert_same_rows(query(spark, d), d, sql)


@pytest.mark.parametrize("folder", FOLDERS)
def test_filter_tag_and_split(spark, folder):
    d = sf_dir(folder)
    shipped = brute.routes(d, "single")[0]
    want = []
    for m in brute.first_deliveries(d):
        err, name, _, payload = brute.envelope(m["data"])
        if err is None and name == shipped["event_name"]:
            want.append((m["message_id"], payload))
    got = bb.filter_events_query(spark, d).collect()
    assert Counter((r.message_id, r.payload) for r in got) == Counter(want)
    assert {r.event_name for r in got} <= {shipped["event_name"]}
    tagged = bb.tag_events_query(spark, d).collect()
    assert Counter((r.message_id, r.payload) for r in tagged) == Counter(want)
    assert {r.tag for r in tagged} <= {shipped["tag"]}
    split = Counter((r.tag, r.message_id) for r in bb.split_by_tag_query(spark, d).collect())
    routed = Counter((r.tag, r.message_id) for r in routing.route_events_query(spark, d).collect())
    assert split == routed


@pytest.mark.parametrize("folder", FOLDERS)
def test_rendered_payloads_and_envelopes_round_trip(spark, folder):
    d = sf_dir(folder)
    outbox = {r["outbox_id"]: r for r in pq.read_table(f"{d}/outbox_rows.parquet").to_pylist()}
    payloads = {r.outbox_id: r.payload for r in bb.render_payloads_query(spark, d).collect()}
    assert set(payloads) == set(outbox)
    for oid, payload in payloads.items():
        value = ast.literal_eval(payload)
        assert value["store"] == outbox[oid]["store"] and value["note"] == outbox[oid]["note"]
    for r in bb.build_envelopes_query(spark, d).collect():
        env = json.loads(r.envelope)
        assert env == {"event_name": outbox[r.outbox_id]["event_name"], "payload": payloads[r.outbox_id]}


def _bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def test_sinks_hold_what_was_written(spark):
    d = sf_dir("sf0.01")
    single = routing.event_router_single_route(spark, d)
    assert _bag(bb.write_table_query(spark, d).select("store", "qty", "at").collect()) == \
        _bag(single.select("store", "qty", "at").collect())
    outbox = pq.read_table(f"{d}/outbox_rows.parquet").to_pylist()
    topic = bb.write_topic_query(spark, d).collect()
    assert sorted(r.message_id for r in topic) == sorted(str(r["outbox_id"]) for r in outbox
                                                          if r["event_name"] is not None)
    routed = routing.event_router(spark, d)
    written = bb.write_routes_query(spark, d)
    assert written.exceptAll(routed).count() == 0 and routed.exceptAll(written).count() == 0
