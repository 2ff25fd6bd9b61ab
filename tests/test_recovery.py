"""Texts in older encodings against Python's own codecs, and orders through nested envelopes."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest

from busflow.functions.text import words_of
from busflow.plans import orders, words
from busflow.streaming.recovery import text_in_older_encoding
from tests import brute_router as brute
from tests.conftest import _norm, assert_same_rows, sf_dir

WORD = re.compile(r"[A-Za-z0-9_']+")


def _words(body: bytes) -> list[str]:
    order = {b"\xff\xfe": "utf-16-le", b"\xfe\xff": "utf-16-be"}.get(body[:2])
    return WORD.findall(body.decode(order, "replace") if order else body.decode("latin-1"))


# Made-up bodies: both byte orders, unpaired surrogates, NUL and non-ASCII units between words, cut-off ends.
BODIES = [b"caf\xe9 au lait", b"\xff", b"\xff\xfe", b"\xff\xfea\x00", b"\xff\xfea\x00b", b"\xfe\xff\x00a\x00b\x00", b"\xfe\xff\x00a\x00\x00\x00b",
          "\ufeffdon't stop_1 䅡 nošw \U0001f600x".encode("utf-16-le"), "\ufeffone\ntwoĀthree".encode("utf-16-be"),
          b"\xff\xfea\x00\x00\xd8b\x00\x00\xdcc\x00", b"\xfe\xff" + b"\x00a" * 200_000 + b"\x61\x00" + b"\x00b", b"\xff\xfeaabb"]


def test_older_encodings(spark):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(BODIES)], "i int, data binary")
    got = {r.i: r.w for r in df.select("i", words_of(text_in_older_encoding(df.data)).alias("w")).collect()}
    assert got == {i: _words(b) for i, b in enumerate(BODIES)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recovered_partner_texts(spark, folder):
    published, added = Counter(), Counter()
    for m in brute.first_deliveries(sf_dir(folder), "partner_messages"):
        at = _norm(m["publish_time"])
        start = at.replace(microsecond=0) - dt.timedelta(seconds=at.second % 15)
        try:
            published.update((start, w) for w in WORD.findall(bytes(m["data"]).decode("utf-8")))
        except UnicodeDecodeError:
            added.update((start, w) for w in _words(bytes(m["data"])))
    got = {(_norm(r.window_start), r.word): (r.published_n, r.n) for r in words.recover_partner_texts(spark, sf_dir(folder)).collect()}
    assert added and got == {k: (published[k], published[k] + n) for k, n in added.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_orders_come_back_unchanged(spark, folder):
    assert_same_rows(orders.orders_fan_out(spark, sf_dir(folder)), sf_dir(folder), orders.ORDERS_FAN_OUT_SQL)
