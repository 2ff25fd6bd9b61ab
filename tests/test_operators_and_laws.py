"""Operators against brute force, and the laws the queries promise."""

from __future__ import annotations

import ast
import json
import math
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from busflow.operators import lateness
from busflow.operators.scan import nearest_rank, prefix_before
from busflow.operators.udfs import flat_map_rows, map_rows
from busflow.plans import delivery, publishing, user_functions, words
from tests.conftest import sf_dir


def _skewed_rows(seed=7, n=3000):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot group holds about a third of the rows; order values repeat.
        g = "hot" if rnd.random() < 0.34 else rnd.choice(["a", "b", "c", None])
        rows.append((g, rnd.randint(0, 400), rnd.randint(-50, 50)))
    return rows


@pytest.mark.parametrize("fn", ["max", "min", "sum"])
def test_prefix_before_matches_brute_force(spark, fn):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "g string, o int, v int")
    got = {(r.g, r.o): r.prefix for r in
           prefix_before(df, "o", "v", fn=fn, group_cols=("g",), partitions=7).collect()}
    for (g, o), value in got.items():
        before = [v for gg, oo, v in rows if gg == g and oo < o]
        want = {"max": max, "min": min, "sum": sum}[fn](before) if before else (0 if fn == "sum" else None)
        assert value == want, (g, o)
    assert len(got) == len({(g, o) for g, o, _ in rows})


def test_prefix_before_without_groups(spark):
    rows = _skewed_rows(seed=3)
    df = spark.createDataFrame(rows, "g string, o int, v int")
    got = {r.o: r.prefix for r in prefix_before(df, "o", "v", fn="max", partitions=5).collect()}
    for o, value in got.items():
        before = [v for _, oo, v in rows if oo < o]
        assert value == (max(before) if before else None)


def test_nearest_rank_matches_brute_force(spark):
    rows = [(g, float(o)) for g, o, _ in _skewed_rows(seed=11)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: (r.p50, r.p95, r.p99) for r in
           nearest_rank(df, ("g",), "x", {"p50": 50, "p95": 95, "p99": 99}).collect()}
    by = defaultdict(list)
    for g, x in rows:
        by[g].append(x)
    for g, xs in by.items():
        xs.sort()
        want = tuple(xs[math.ceil(p * len(xs) / 100) - 1] for p in (50, 95, 99))
        assert got[g] == want


def test_map_rows_expression_and_python(spark):
    df = spark.createDataFrame([("ab",), (None,), ("xyz",)], "s string")
    expr = map_rows(df, lambda c: F.upper(c), "s", out="u").collect()
    assert [r.u for r in expr] == ["AB", None, "XYZ"]
    py = map_rows(df, lambda v: len(v), "s", out="n", return_type="int").collect()
    assert [r.n for r in py] == [2, None, 3]


def test_flat_map_rows_yields_any_number_of_tagged_rows(spark):
    df = spark.createDataFrame([(0,), (1,), (3,)], "k int")

    def gen(row):
        for i in range(row["k"]):
            yield ("odd" if i % 2 else "even"), {"k": row["k"], "i": i}

    out = flat_map_rows(df, gen, "tag string, k int, i int", tag_col="tag").collect()
    assert sorted((r.tag, r.k, r.i) for r in out) == sorted(
        [("even", 1, 0), ("even", 3, 0), ("odd", 3, 1), ("even", 3, 2)])


def test_user_function_queries(spark):
    d = sf_dir("sf0.001")
    deliveries = pq.read_table(f"{d}/bus_messages.parquet").to_pylist()
    digests = user_functions.map_rows_query(spark, d)
    assert digests.count() == len(deliveries)
    tagged = user_functions.flat_map_rows_query(spark, d).collect()
    assert {r.tag for r in tagged} <= {"checkouts", "pings"}


def _exact_words_per_hour(data_dir):
    import re
    best = {}
    for r in pq.read_table(f"{data_dir}/text_messages.parquet").to_pylist():
        cur = best.get(r["message_id"])
        if cur is None or r["received_at"] < cur["received_at"]:
            best[r["message_id"]] = r
    per_hour = defaultdict(Counter)
    for r in best.values():
        try:
            text = bytes(r["data"]).decode("utf-8")
        except UnicodeDecodeError:
            continue
        hour = r["publish_time"].replace(minute=0, second=0, microsecond=0, tzinfo=None)
        per_hour[hour].update(re.findall(r"[A-Za-z0-9_']+", text))
    return per_hour


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_words_within_five_percent(spark, folder):
    d = sf_dir(folder)
    exact = _exact_words_per_hour(d)
    got = {r.hour_start: (r.words, r.distinct_estimate)
           for r in words.approx_distinct_words_per_hour(spark, d).collect()}
    assert set(got) == {h for h, c in exact.items() if c}
    for h, c in exact.items():
        if c:
            assert got[h][0] == sum(c.values())
            assert abs(got[h][1] - len(c)) <= 0.05 * len(c)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_within_bounds(spark, folder):
    d = sf_dir(folder)
    total = Counter()
    for c in _exact_words_per_hour(d).values():
        total.update(c)
    t = sum(total.values())
    c20 = sorted(total.values(), reverse=True)[19]
    got = {r.word: r.n_estimate for r in words.heavy_hitter_words(spark, d).collect()}
    assert len(got) == 20
    for w, n in got.items():
        assert total[w] >= c20 - 0.001 * t and abs(n - total[w]) <= 0.001 * t
    for w, n in total.items():
        if n > c20 + 0.001 * t:
            assert w in got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_latency_quantiles_within_rank_error(spark, folder):
    d = sf_dir(folder)
    exact = delivery.delivery_latency_stats(spark, d)
    lat = delivery._latencies(spark, d)
    by_hour = defaultdict(list)
    for r in lat.collect():
        by_hour[r.hour_start].append(r.latency_ms)
    approx = {r.hour_start: r for r in delivery.approx_delivery_latency_quantiles(spark, d).collect()}
    assert set(approx) == {r.hour_start for r in exact.collect()}
    for h, xs in by_hour.items():
        n = len(xs)
        assert approx[h].messages == n
        for p, est in ((50, approx[h].p50_ms), (95, approx[h].p95_ms), (99, approx[h].p99_ms)):
            at_or_below = sum(1 for x in xs if x <= est)
            assert (p / 100 - 0.01) * n <= at_or_below <= (p / 100 + 0.01) * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_ordering_keys(spark, folder):
    d = sf_dir(folder)
    best = {}
    for r in pq.read_table(f"{d}/bus_messages.parquet").to_pylist():
        cur = best.get(r["message_id"])
        if cur is None or r["received_at"] < cur["received_at"]:
            best[r["message_id"]] = r
    keys, msgs = defaultdict(set), Counter()
    for r in best.values():
        h = r["publish_time"].replace(minute=0, second=0, microsecond=0, tzinfo=None)
        msgs[h] += 1
        if r["ordering_key"]:
            keys[h].add(r["ordering_key"])
    for r in delivery.approx_distinct_ordering_keys(spark, d).collect():
        exact = len(keys[r.hour_start])
        assert r.messages == msgs[r.hour_start]
        assert abs(r.keys_estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_publish_events_round_trip(spark, folder):
    d = sf_dir(folder)
    outbox = {r["outbox_id"]: r for r in pq.read_table(f"{d}/outbox_rows.parquet").to_pylist()}
    got = publishing.publish_events(spark, d).collect()
    assert len(got) == sum(1 for r in outbox.values() if r["event_name"] is not None)
    for r in got:
        src = outbox[r.outbox_id]
        env = json.loads(bytes(r.body).decode("utf-8"))
        assert env == {"event_name": src["event_name"], "payload": r.payload}
        value = ast.literal_eval(r.payload)
        assert list(value) == ["store", "qty", "at", "note"]
        at = src["occurred_at"]
        assert value == {"store": src["store"], "qty": None if src["qty"] is None else str(src["qty"]),
                         "at": None if at is None else at.strftime("%Y-%m-%d %H:%M:%S"),
                         "note": src["note"]}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_publish_then_route_returns_the_selected_rows(spark, folder):
    d = sf_dir(folder)
    want = Counter()
    for r in pq.read_table(f"{d}/outbox_rows.parquet").to_pylist():
        if r["event_name"] == "cart checkout - 1" and None not in (r["store"], r["qty"], r["occurred_at"]):
            want[(r["store"], r["qty"], r["occurred_at"].replace(microsecond=0, tzinfo=None))] += 1
    got = Counter((r.store, r.qty, r.at) for r in publishing.publish_then_route(spark, d).collect())
    assert got == want


def test_word_count_laws(spark):
    d = sf_dir("sf0.01")
    counts = words.windowed_word_count(spark, d)
    total = counts.agg(F.sum("n")).first()[0]
    assert total == words.extract_words(spark, d).count()
    live = words.windowed_word_count_live(spark, d)
    lv = {(r.window_start, r.word): r.n for r in live.collect()}
    al = {(r.window_start, r.word): r.n for r in counts.collect()}
    assert all(n <= al[k] for k, n in lv.items())
    late = {r.window_start: r.late_words for r in words.late_messages_per_window(spark, d).collect()}
    for w in {k[0] for k in al}:
        diff = sum(n for k, n in al.items() if k[0] == w) - sum(n for k, n in lv.items() if k[0] == w)
        assert diff == late.get(w, 0)


def test_heavy_hitters_are_the_most_frequent_words(spark):
    d = sf_dir("sf0.01")
    exact = {r.word: r.n for r in words.word_frequencies(spark, d).collect()}
    got = {r.word: r.n_estimate for r in words.heavy_hitter_words(spark, d).collect()}
    assert sorted(got.values()) == sorted(exact.values())[-len(got):]
    assert all(exact[w] == n for w, n in got.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_flags_agree_between_watermark_and_window_close(spark, folder):
    d = sf_dir(folder)
    msgs = words.text_messages(spark, d)
    by_watermark = {r.message_id: r.late for r in lateness.with_watermark(msgs).select("message_id", "late").collect()}
    by_close = {r.message_id: r.late for r in lateness.with_late_flag(msgs).select("message_id", "late").collect()}
    assert by_watermark == by_close
    assert any(by_close.values()) or folder == "odd"
