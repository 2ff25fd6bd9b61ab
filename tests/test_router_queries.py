"""Router queries against the brute-force restatement in ``brute_router``."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from busflow.operators.router import delivered_rows, quarantined, route_outcomes
from busflow.operators.routing import routes_from_specs
from busflow.plans import routing
from tests import brute_router as brute
from tests.conftest import _norm, sf_dir

FOLDERS = ["sf0.01", "odd"]
UNION = brute.UNION


def _bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def _spark_bag(df, cols):
    return _bag([tuple(r[c] for c in cols) for r in df.collect()])


def _naive(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


@pytest.mark.parametrize("folder", FOLDERS)
def test_event_router(spark, folder):
    d = sf_dir(folder)
    rows, _ = brute.router(d)
    cols = ["tag", "message_id", *UNION]
    assert _spark_bag(routing.event_router(spark, d), cols) == _bag([[r[c] for c in cols] for r in rows])


@pytest.mark.parametrize("folder", FOLDERS)
def test_event_router_fan_out_and_its_law(spark, folder):
    d = sf_dir(folder)
    rows, _ = brute.router(d, fan_out=True)
    cols = ["tag", "message_id", *UNION]
    got = routing.event_router_fan_out(spark, d)
    assert _spark_bag(got, cols) == _bag([[r[c] for c in cols] for r in rows])
    # Dropping rows of routes that are not first for their name gives event_router.
    first_only = got.where(F.col("tag") != "checkout audit")
    assert _spark_bag(first_only, cols) == _spark_bag(routing.event_router(spark, d), cols)


@pytest.mark.parametrize("folder", FOLDERS)
def test_single_route(spark, folder):
    d = sf_dir(folder)
    rows, _ = brute.router(d, route_set="single")
    cols = ["message_id", "store", "qty", "at"]
    assert _spark_bag(routing.event_router_single_route(spark, d), cols) == \
        _bag([[r[c] for c in cols] for r in rows])


def test_route_backfill_is_a_restriction_of_the_router(spark):
    d = sf_dir("sf0.01")
    since = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
    rows, _ = brute.router(d, since=since)
    cols = ["tag", "message_id", *UNION]
    assert _spark_bag(routing.route_backfill(spark, d), cols) == _bag([[r[c] for c in cols] for r in rows])


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_and_coverage_law(spark, folder):
    d = sf_dir(folder)
    rows, quarantine = brute.router(d)
    got = routing.quarantined_messages(spark, d)
    assert _spark_bag(got, ["message_id", "error", "tag", "publish_time"]) == \
        _bag([(m, e, t, _naive(p)) for m, e, t, p in quarantine])
    routed_ids = {r["message_id"] for r in rows}
    assert routed_ids.isdisjoint({q[0] for q in quarantine})
    by_pair = Counter((t, e) for _, e, t, _ in quarantine if t is not None)
    assert _spark_bag(routing.payload_errors_by_route(spark, d), ["tag", "error", "messages"]) == \
        _bag([(t, e, n) for (t, e), n in by_pair.items()])


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_envelopes(spark, folder):
    d = sf_dir(folder)
    want = [(m["message_id"], *brute.envelope(m["data"])) for m in brute.first_deliveries(d)]
    got = routing.parse_envelopes_query(spark, d)
    assert _spark_bag(got, ["message_id", "error", "event_name", "payload_state", "payload"]) == _bag(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_route_and_fan_out_events(spark, folder):
    d = sf_dir(folder)
    rs = brute.routes(d, "main")
    first, every = [], []
    for m in brute.first_deliveries(d):
        err, name, state, payload = brute.envelope(m["data"])
        if err:
            continue
        matches = [r for r in rs if r["event_name"] == name]
        if matches:
            first.append((m["message_id"], matches[0]["tag"], matches[0]["position"], payload))
            every.extend((m["message_id"], r["tag"], r["position"]) for r in matches)
    assert _spark_bag(routing.route_events_query(spark, d), ["message_id", "tag", "position", "payload"]) == _bag(first)
    assert _spark_bag(routing.fan_out_events_query(spark, d), ["message_id", "tag", "position"]) == _bag(every)


@pytest.mark.parametrize("folder", FOLDERS)
def test_unrouted_names_and_window_counts(spark, folder):
    d = sf_dir(folder)
    names = {r["event_name"] for r in brute.routes(d, "main")}
    groups: dict = {}
    windows: Counter = Counter()
    for m in brute.first_deliveries(d):
        err, name, _, _ = brute.envelope(m["data"])
        if err:
            continue
        pt = _naive(m["publish_time"])
        start = pt.replace(microsecond=0) - dt.timedelta(seconds=pt.second % 15)
        windows[(start, name)] += 1
        if name in names:
            continue
        g = groups.setdefault(name, [0, pt, pt])
        g[0] += 1
        g[1] = min(g[1], pt)
        g[2] = max(g[2], pt)
    assert _spark_bag(routing.unrouted_event_names(spark, d),
                      ["event_name", "messages", "first_publish", "last_publish"]) == \
        _bag([(k, *v) for k, v in groups.items()])
    assert _spark_bag(routing.event_counts_per_window(spark, d), ["window_start", "event_name", "messages"]) == \
        _bag([(*k, n) for k, n in windows.items()])


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_payloads_and_unknown_fields(spark, folder):
    d = sf_dir(folder)
    parsed = brute.payload_fields(d)
    want = [(m, f, k, v) for m, _, fields in parsed for f, (k, v) in fields.items()]
    assert _spark_bag(routing.parse_payloads(spark, d), ["message_id", "field", "kind", "value"]) == _bag(want)
    rs = {r["tag"]: {f["name"] for f in r["fields"]} for r in brute.routes(d, "main")}
    unknown = Counter((tag, f) for _, tag, fields in parsed for f in fields if f not in rs[tag])
    assert _spark_bag(routing.payload_unknown_fields(spark, d), ["tag", "field", "messages"]) == \
        _bag([(t, f, n) for (t, f), n in unknown.items()])


@pytest.mark.parametrize("folder", FOLDERS)
def test_conform_rows_for_pings(spark, folder):
    d = sf_dir(folder)
    route = next(r for r in brute.routes(d, "main") if r["tag"] == "pings")
    want = []
    for m in brute.first_deliveries(d):
        err, name, state, payload = brute.envelope(m["data"])
        if err or name != route["event_name"]:
            continue
        e, vals = brute.conform(state, payload, route["fields"])
        vals = vals or {}
        want.append((m["message_id"], vals.get("device"), vals.get("reading"), vals.get("ok"), vals.get("at"), e))
    got = routing.conform_rows(spark, d)
    assert _spark_bag(got, ["message_id", "device", "reading", "ok", "at", "error"]) == _bag(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_reports_on_routed_rows(spark, folder):
    d = sf_dir(folder)
    rows, _ = brute.router(d)

    def window(ts):
        ts = _naive(ts)
        return ts.replace(microsecond=0) - dt.timedelta(seconds=ts.second % 15)

    routed = Counter((window(r["publish_time"]), r["tag"]) for r in rows)
    assert _spark_bag(routing.routed_counts_per_window(spark, d), ["window_start", "tag", "messages"]) == \
        _bag([(*k, n) for k, n in routed.items()])

    qty: dict = {}
    for r in rows:
        if r["tag"] == "checkouts":
            g = qty.setdefault((window(r["publish_time"]), r["store"]), [0, 0])
            g[0] += 1
            g[1] += r["qty"]
    assert _spark_bag(routing.checkout_qty_per_window(spark, d), ["window_start", "store", "rows", "qty"]) == \
        _bag([(*k, *v) for k, v in qty.items()])

    reasons: dict = {}
    for r in rows:
        if r["tag"] != "returns":
            continue
        listed = r["reasons"] or [None]
        for reason in listed:
            g = reasons.setdefault(reason, [0, set(), 0])
            g[0] += 1
            if r["message_id"] not in g[1]:
                g[1].add(r["message_id"])
                g[2] += r["qty"]
    assert _spark_bag(routing.returns_by_reason(spark, d), ["reason", "occurrences", "returns", "qty"]) == \
        _bag([(k, v[0], len(v[1]), v[2]) for k, v in reasons.items()])

    pings: dict = {}
    for r in rows:
        if r["tag"] != "pings":
            continue
        hour = r["at"].replace(minute=0, second=0, microsecond=0)
        g = pings.setdefault((r["device"], hour), [0, [], 0])
        g[0] += 1
        if r["reading"] is not None:
            g[1].append(r["reading"])
        if r["ok"] is False:
            g[2] += 1
    want = [(dev, h, n, len(vals), (sum(vals) / len(vals)) if vals else None,
             min(vals) if vals else None, max(vals) if vals else None, bad)
            for (dev, h), (n, vals, bad) in pings.items()]
    got = routing.ping_stats_per_device(spark, d)
    cols = ["device", "hour_start", "pings", "readings", "avg_reading", "min_reading", "max_reading", "not_ok"]
    got_rows = [tuple(r[c] for c in cols) for r in got.collect()]
    # Averages are compared to 1e-9 relative: summation order differs.
    key = lambda r: (r[0], r[1])
    assert sorted(map(key, got_rows)) == sorted(map(key, want))
    for g, w in zip(sorted(got_rows, key=key), sorted(want, key=key)):
        assert g[2:4] == w[2:4] and g[5:] == w[5:]
        assert (g[4] is None and w[4] is None) or g[4] == pytest.approx(w[4], rel=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_envelope_errors_by_kind(spark, folder):
    d = sf_dir(folder)
    c = Counter()
    for m in brute.first_deliveries(d):
        pt = _naive(m["publish_time"]).replace(minute=0, second=0, microsecond=0)
        c[(pt, brute.envelope(m["data"])[0] or "ok")] += 1
    assert _spark_bag(routing.envelope_errors_by_kind(spark, d), ["hour_start", "outcome", "messages"]) == \
        _bag([(*k, n) for k, n in c.items()])


def test_each_route_rewrites_its_own_payload(spark):
    def renamed(new):
        return lambda payload: F.replace(payload, F.lit("'x'"), F.lit(f"'{new}'"))

    routes = routes_from_specs([
        {"event_name": "sale", "tag": "a", "table": "a", "fields": [("left", "string", True)], "preprocess": renamed("left")},
        {"event_name": "sale", "tag": "b", "table": "b", "fields": [("right", "string", True)], "preprocess": renamed("right")},
        {"event_name": "visit", "tag": "c", "table": "c", "fields": [("x", "string", True)]}])
    # Made-up messages: a flat payload, one only Python can read, one without a hook, one that fails.
    bodies = [("1", "sale", "{'x': 'one'}"), ("2", "sale", "{'x': 't' 'wo'}"), ("3", "visit", "{'x': 'three'}"),
              ("4", "sale", "{'y': 'four'}")]
    messages = spark.createDataFrame([(i, json.dumps({"event_name": n, "payload": p}).encode(), None) for i, n, p in bodies],
                                     "message_id string, data binary, publish_time timestamp")
    outcomes = route_outcomes(messages, routes, fan_out=True)
    rows = {(r.tag, r.message_id, r.left, r.right, r.x) for r in delivered_rows(outcomes).collect()}
    assert rows == {("a", "1", "one", None, None), ("b", "1", None, "one", None), ("a", "2", "two", None, None),
                    ("b", "2", None, "two", None), ("c", "3", None, None, "three")}
    assert [(r.message_id, r.error, r.tag) for r in quarantined(outcomes).collect()] == [("4", "unknown_field", "a")]
    first = {(r.tag, r.message_id) for r in delivered_rows(route_outcomes(messages, routes)).collect()}
    assert first == {("a", "1"), ("a", "2"), ("c", "3")}


def test_conversion_has_no_checks_per_route(spark):
    messages = spark.createDataFrame([], "message_id string, data binary, publish_time timestamp")

    def branches(n: int) -> int:
        routes = routes_from_specs([{"event_name": f"e{i}", "tag": f"t{i}", "table": f"t{i}", "fields": [("qty", "bigint", True)]}
                                    for i in range(n)])
        return route_outcomes(messages, routes)._jdf.queryExecution().analyzed().toString().count("CASE WHEN")

    assert branches(12) == branches(1)
