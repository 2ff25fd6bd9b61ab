"""Payloads and envelopes at the edges: very long, with trailing text, with huge integers (all made up)."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from busflow.functions.envelopes import classify_envelope
from busflow.functions.literals import _NOT_LITERAL, BadValue, convert, parse_literal, payload_fields
from busflow.operators.udfs import flat_map_rows, map_rows

HUGE = "9" * 5000


@pytest.mark.parametrize("text", ["{'a': 1} # text", "{'a': ...}", "set()", "{'a': 1} x", "..."])
def test_what_is_not_a_literal(text):
    assert parse_literal(text) is _NOT_LITERAL


def test_a_hash_sign_in_a_string_is_no_comment():
    assert parse_literal("{'a': '# 1'}") == {"a": "# 1"}


def test_huge_integers_do_not_fail():
    assert classify_envelope(f'{{"event_name": "e", "payload": "x", "n": {HUGE}}}') == (None, "e", "string", "x")
    assert classify_envelope('{"event_name": 1, "payload": "x"}')[1] is None
    with pytest.raises(BadValue):
        convert(HUGE, T.LongType())
    assert convert("-0009223372036854775808", T.LongType()) == -(1 << 63)
    fields = payload_fields("{'a': 0x" + "f" * 5000 + "}")[1]
    assert len(fields[0][2]) > 6000


def test_nullable_integers_reach_user_functions_unchanged(spark):
    df = spark.createDataFrame([(9007199254740993,), (None,)], "n long")
    assert [r.s for r in map_rows(df, lambda n: f"<{n:d}>", "n", "s", "string").collect()] == ["<9007199254740993>", None]
    seen = flat_map_rows(df, lambda row: [{"s": repr(row["n"])}], "s string").collect()
    assert [r.s for r in seen] == ["9007199254740993", "None"]
