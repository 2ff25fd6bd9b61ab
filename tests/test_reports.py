"""Device and store reports against plain Python over the brute-force router's rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import types as T

from busflow.plans import reports
from busflow.plans.common import route_set
from busflow.session import scratch_database
from busflow.sources.tables import DELIVERY_SCHEMA, load_table
from busflow.sources.topics import FileTopic
from busflow.streaming.landed import LandedIds
from busflow.streaming.latest import LatestRows, start_latest
from tests import brute_router as brute
from tests.conftest import _norm, sf_dir

FOLDERS = ["sf0.01", "odd"]


def _rows(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=str)


def _pings(folder):
    published = {m["message_id"]: m["publish_time"] for m in brute.first_deliveries(folder)}
    devices = defaultdict(list)
    for r in brute.router(folder)[0]:
        if r["tag"] == "pings":
            devices[r["device"]].append((_norm(r["at"]), published[r["message_id"]], r["message_id"], r["reading"], r["ok"]))
    return devices


def _latest(devices):
    out = []
    for device, pings in devices.items():
        at, _, message, reading, ok = max(pings, key=lambda p: p[:3])
        out.append((device, at, message, _norm(reading), ok, len(pings)))
    return sorted(out, key=str)


@pytest.mark.parametrize("folder", FOLDERS)
def test_newest_ping_of_every_device(spark, folder):
    d = sf_dir(folder)
    assert _rows(reports.device_latest(spark, d)) == _latest(_pings(d))


def test_newest_pings_do_not_depend_on_batches_or_crashes(spark, monkeypatch):
    d = sf_dir("sf0.001")
    routes = route_set(spark, d, "main")
    database, folder = scratch_database(spark, "test_latest")
    latest = LatestRows(f"{database}.devices", f"{folder}/devices", "device", ("at", "publish_time", "message_id"), "pings", slices=4)
    latest.create(spark, T.StructType([*routes.schema_of("pings").fields, T.StructField("message_id", T.StringType()),
                                       T.StructField("publish_time", T.TimestampType())]))
    topic = FileTopic(f"{folder}/landing", DELIVERY_SCHEMA)
    deliveries = load_table(spark, d, "bus_messages")
    cuts = ["2027-01-01", "2026-03-06", "2026-03-04", "2026-01-01"]  # the newest messages come first

    def run():
        start_latest(topic.read_stream(spark), routes, "pings", latest, f"{folder}/checkpoint").awaitTermination()

    record = LandedIds.record
    for end, start in zip(cuts, cuts[1:]):
        topic.publish(deliveries.where(f"received_at >= '{start}' and received_at < '{end}'"))
        if start == cuts[2]:  # the table is written, but the batch is not finished
            monkeypatch.setattr("busflow.streaming.latest.LandedIds.record", lambda *_: 1 / 0)
            with pytest.raises(Exception, match="division"):
                run()
            monkeypatch.setattr("busflow.streaming.latest.LandedIds.record", record)
        run()
    got = latest.read(spark).select("device", "at", "message_id", "reading", "ok", "pings")
    assert _rows(got) == _latest(_pings(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_silences(spark, folder):
    devices = _pings(sf_dir(folder))
    day = dt.timedelta(hours=24)
    newest = max(p[0] for pings in devices.values() for p in pings)
    want = []
    for device, pings in devices.items():
        times = sorted({p[0] for p in pings})
        want += [(device, a, b) for a, b in zip(times, times[1:]) if b - a > day]
        want += [(device, times[-1], None)] * (newest - times[-1] > day)
    assert want and _rows(reports.device_silences(spark, sf_dir(folder))) == sorted(want, key=str)


def test_exactly_a_day_is_no_silence(spark):
    # Made-up pings: exactly 24 hours apart, then a microsecond more.
    pings = spark.sql("""SELECT device, timestamp(at) AS at FROM VALUES
        ('a', '2024-01-01 12:00:00'), ('a', '2024-01-02 12:00:00'), ('a', '2024-01-02 12:00:00'), ('a', '2024-01-03 12:00:00.000001'),
        ('b', '2024-01-02 12:00:00.000001') AS t(device, at)""")
    assert [(r.device, r.silent_until is None) for r in reports.silences(pings).collect()] == [("a", False)]
    assert reports.silences(pings.where("false")).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_store_balance(spark, folder):
    days = defaultdict(lambda: [0, 0])
    for r in brute.router(sf_dir(folder))[0]:
        if r["tag"] in ("checkouts", "checkouts v2", "returns"):
            days[r["store"], _norm(r["at"]).date()][r["tag"] == "returns"] += r["qty"]
    balance, want = defaultdict(int), []
    for (store, day), (out, back) in sorted(days.items()):
        balance[store] += out - back
        want.append((store, day, out, back, balance[store]))
    assert want and _rows(reports.store_balance_per_day(spark, sf_dir(folder))) == sorted(want, key=str)
