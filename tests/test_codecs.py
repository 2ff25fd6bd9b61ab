"""Hand-written cases for envelopes, payloads, rendering and words."""

from __future__ import annotations

import ast
import datetime as dt
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from busflow.functions.envelopes import classify_envelope, parse_envelopes
from busflow.functions.literals import conform_value, payload_fields
from busflow.functions.render import render_payload
from busflow.functions.text import WORD_PATTERN, decode_utf8, words_of
from busflow.operators.router import delivered_rows, quarantined, route_outcomes
from busflow.operators.routing import routes_from_specs
from pyspark.sql import types as T

UTC = dt.timezone.utc


def messages_df(spark, bodies):
    rows = [(str(i), b, dt.datetime(2024, 1, 1, tzinfo=UTC)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "message_id string, data binary, publish_time timestamp")


# The sample envelope of the publisher, with the clock fixed.
SAMPLE = ('{"event_name":"super duper event - 1","payload":"{\'string\': \'CO\', \'int\': \'100\', '
          '\'timestamp\': \'2024-01-01 00:00:07\'}"}')


def test_sample_envelope_routes_to_one_typed_row(spark):
    routes = routes_from_specs([{"event_name": "super duper event - 1", "tag": "super duper", "table": "t",
                                 "fields": [("string", "string", True), ("int", "bigint", True),
                                            ("timestamp", "timestamp", True)]}]).validate()
    out = delivered_rows(route_outcomes(messages_df(spark, [SAMPLE.encode()]), routes)).collect()
    assert [(r.tag, r.string, r.int, r.timestamp) for r in out] == \
        [("super duper", "CO", 100, dt.datetime(2024, 1, 1, 0, 0, 7))]


# Envelope bodies and their outcome for one route on event name 'e'. All are
# made up for the test, including the broken and non-UTF-8 ones.
ENVELOPE_CASES = [
    (b'{"event_name":"e","payload":"{\'a\': \'x\'}","extra":1}', "row"),
    (b'{"event_name":"E","payload":"{\'a\': \'x\'}"}', "dropped"),
    (b'{"event_name":"other","payload":"{broken"}', "dropped"),
    (b'{"event_name":"other"}', "dropped"),
    (b'{"event_name":null}', "dropped"),
    (b'{"event_name":1}', "dropped"),
    (b'{"event_name":"other","event_name":"e","payload":"{\'a\': \'x\'}"}', "row"),
    (b'{}', "no_event_name"),
    (b'{"Event_Name":"e"}', "no_event_name"),
    (b'{"event_name":"e"}', "no_payload"),
    (b'{"event_name":"e","payload":{"a":"x"}}', "payload_not_string"),
    (b'nope', "not_object"),
    (b'[1]', "not_object"),
    (b"{'event_name':'e'}", "not_object"),
    (b'', "not_object"),
    (b'\xff\x41', "not_utf8"),
    (b'{"event_name":"e","payload":"{\'a\': \'x\'}"} junk', "not_object"),
    (b'  {"event_name":"e","payload":"{\'a\': \'x\'}"}\n', "row"),
    (b'{"event_name":"e","payload":"{\'a\': \'x\'}","n":NaN}', "not_object"),
    (b'{ "payload" : "{\'a\': \'x\'}" ,\t"event_name" : "\\u0065" }', "row"),
    (b'{"event_name":"e","payload":"{\'a\': \'x\\u00e9\\/\'}"}', "row_escaped"),
    (b'{"event_name":"e","payload":"{\'a\': \'\\ud83d\\ude00\'}"}', "row_emoji"),
    (b'{"event_name":"e","payload":"{\'a\': \'x\'}"}\x0b', "not_object"),
    (b'{"event_name":"e","payload":"tab\there"}', "not_object"),
]


@pytest.mark.parametrize("body,expected", ENVELOPE_CASES)
def test_envelope_edge_cases(spark, body, expected):
    routes = routes_from_specs([{"event_name": "e", "tag": "t", "table": "t",
                                 "fields": [("a", "string", False)]}]).validate()
    outcomes = route_outcomes(messages_df(spark, [body]), routes).cache()
    rows = delivered_rows(outcomes).collect()
    bad = quarantined(outcomes).collect()
    if expected == "row":
        assert [r.a for r in rows] == ["x"] and not bad
    elif expected == "row_escaped":
        assert [r.a for r in rows] == ["x\u00e9/"] and not bad
    elif expected == "row_emoji":
        assert [r.a for r in rows] == ["\U0001F600"] and not bad
    elif expected == "dropped":
        assert not rows and not bad
    else:
        assert not rows and [r.error for r in bad] == [expected]


def test_equal_bodies_give_two_rows(spark):
    routes = routes_from_specs([{"event_name": "e", "tag": "t", "table": "t",
                                 "fields": [("a", "string", False)]}]).validate()
    body = b'{"event_name":"e","payload":"{\'a\': \'x\'}"}'
    assert delivered_rows(route_outcomes(messages_df(spark, [body, body]), routes)).count() == 2


def test_classify_matches_spark_udf(spark):
    bodies = [b for b, _ in ENVELOPE_CASES]
    got = parse_envelopes(messages_df(spark, bodies)).orderBy(F.col("message_id").cast("int")).collect()
    for body, row in zip(bodies, got):
        try:
            text = body.decode("utf-8")
        except UnicodeDecodeError:
            text = None
        assert (row.error, row.event_name, row.payload_state, row.payload) == classify_envelope(text)


def _conform(payload, dtype, required=False):
    return conform_value("string", payload, [("a", T.DataType.fromDDL(dtype), required)])


@pytest.mark.parametrize("payload,dtype,expected", [
    ("{'a': '100'}", "bigint", 100),
    ("{'a': 100}", "bigint", 100),
    ("{'a': 0x64}", "bigint", 100),
    ("{'a': True}", "boolean", True),
    ("{'a': None}", "string", None),
    ("{}", "string", None),
    ("{'a': 'None or True'}", "string", "None or True"),
    ("{'a': u'x'}", "string", "x"),
    ("{'a': 'x',}", "string", "x"),
    ('{"a": "x"}', "string", "x"),
    ("{'a': '\\x78'}", "string", "x"),
    ("{'a': 'it\\'s'}", "string", "it's"),
    ("{'a': 'x', 'a': 'y'}", "string", "y"),
    ("{'a': (1, 2)}", "array<bigint>", [1, 2]),
    ("{'a': [1, 2]}", "array<bigint>", [1, 2]),
    ("{'a': {'b': '1'}}", "struct<b:bigint>", {"b": 1}),
    ("{'a': '1.5'}", "double", 1.5),
    ("{'a': 7}", "double", 7.0),
    ("{'a': '2024-02-29 23:59:59.5'}", "timestamp", 1709251199500000),
])
def test_payload_values(payload, dtype, expected):
    error, row = _conform(payload, dtype)
    assert error is None and row["a"] == expected


@pytest.mark.parametrize("payload,dtype,error", [
    ("{'a': 'x'}", "bigint", "bad_value"),
    ("{'a': '1.5'}", "bigint", "bad_value"),
    ("{'a': '9223372036854775808'}", "bigint", "bad_value"),
    ("{'a': True}", "bigint", "bad_value"),
    ("{'a': 'x', 'b': 'y'}", "string", "unknown_field"),
    ("{'a': true}", "string", "not_literal"),
    ("{'a': null}", "string", "not_literal"),
    ("{'a': len('x')}", "string", "not_literal"),
    ("{'a': 'x'} junk", "string", "not_literal"),
    ("'x'", "string", "not_dict"),
    ("[{'a': 'x'}]", "string", "not_dict"),
    ("{'a': 10L}", "bigint", "not_literal"),
    ("{'a': 010}", "bigint", "not_literal"),
    ("{'a': '2023-02-29 00:00:00'}", "timestamp", "bad_value"),
    ("{'a': '2023-01-01T00:00:00'}", "timestamp", "bad_value"),
    ("{'a': 1e400}", "bigint", "bad_value"),
])
def test_payload_failures(payload, dtype, error):
    assert _conform(payload, dtype)[0] == error


def test_required_field_missing_or_none():
    assert _conform("{}", "string", required=True)[0] == "missing_field"
    assert _conform("{'a': None}", "string", required=True)[0] == "missing_field"


def test_payload_fields_kinds():
    status, fields = payload_fields("{'s': 'x', 'i': -3, 'f': 45.80, 'b': False, 'n': None, "
                                    "'l': [1], 't': (1,), 'd': {}, 'z': {1}, 'y': b'x', 'c': 1j}")
    assert status == "ok"
    assert {f: (k, v) for f, k, v in fields} == {
        "s": ("str", "x"), "i": ("int", "-3"), "f": ("float", "45.8"), "b": ("bool", "False"),
        "n": ("none", None), "l": ("list", None), "t": ("tuple", None), "d": ("dict", None),
        "z": ("set", None), "y": ("bytes", None), "c": ("complex", None)}


# Text with quotes, backslashes, control characters and any Unicode except surrogates.
_text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), _text), min_size=2, max_size=2))
def test_rendered_payload_round_trips(spark, values):
    df = spark.createDataFrame([tuple(values)], "a string, b string")
    payload = df.select(render_payload([("a", F.col("a")), ("b", F.col("b"))]).alias("p")).first().p
    assert ast.literal_eval(payload) == {"a": values[0], "b": values[1]}
    body = df.select(F.to_json(F.struct(F.lit("n").alias("event_name"),
                                        F.lit(payload).alias("payload"))).alias("j")).first().j
    assert json.loads(body) == {"event_name": "n", "payload": payload}


def test_words_and_decoding(spark):
    # Made-up bodies: one text, one surrogate encoded as UTF-8 (invalid), one empty.
    df = spark.createDataFrame([(b"It's a caf\xc3\xa9, A a_b 42 x-y",), (b"\xed\xa0\x80",), (b"",)], "d binary")
    rows = df.select(words_of(decode_utf8(F.col("d"))).alias("w"), decode_utf8(F.col("d")).alias("t")).collect()
    assert rows[0].w == ["It's", "a", "caf", "A", "a_b", "42", "x", "y"]
    assert rows[1].t is None
    assert rows[2].t == "" and rows[2].w == []
    assert WORD_PATTERN == "[A-Za-z0-9_']+"


_FIELD_SETS = [
    [("a", "bigint", True), ("b", "double", False), ("c", "timestamp", False)],
    [("a", "string", False), ("b", "boolean", False), ("c", "array<string>", False)],
    [("a", "array<string>", False), ("b", "struct<channel:string,retries:bigint>", False),
     ("c", "string", False)],
    [("a", "array<bigint>", False), ("b", "date", False), ("c", "string", False)],
]


# Flat payload tokens, including awkward ones, for the native-versus-Python
# comparison; the payloads built from them are made up for the test.
_TOKEN_CHOICES = (
    ["None", "True", "False", "0", "-0", "-0.0", "7", "-12", "1.5", "45.80",
     "9223372036854775807", "9223372036854775808", "-9223372036854775808",
     "123456789012345678901234567890", "0.1000000000000000055511151231257827"]
    + ["'x'", "''", "'100'", "'+5'", "'-007'", "'1.'", "'.5'", "'1e5'", "' 5'", "'True'",
       "'2024-02-29 23:59:59'", "'2023-02-29 00:00:00'", "'2024-01-01 24:00:00'",
       "'2024-01-01 00:00:00.1'", "'2024-01-01 00:00:00.1234567'", "'0000-01-01 00:00:00'",
       "'2024-01-01T00:00:00'", "'café'", "'tab\there'"])


def test_plain_literals_are_read_without_the_python_parser(monkeypatch):
    import random

    from busflow.functions import literals
    rnd = random.Random(3)
    # Made-up payloads: pieces of literals, JSON and neither, put together at random.
    pieces = ["'a'", "'it: None'", "''", "None", "True", "null", "true", "NaN", "-0", "007", "1.5", "1e400", "-Infinity", "'null'", '"x"', "'\\n'",
              "[", "]", "{", "}", "{'a': ", "{'b': [", ", ", ",", ": ", " ", "\t", "b'x'", "(1,)", "# c", "'é'", "{}", "[]", "1_0", "xNone"]
    texts = ["".join(rnd.choices(pieces, k=rnd.randint(1, 7))) for _ in range(60000)]
    texts += [f"{{'a': {rnd.choice(pieces)}, 'b': [{rnd.choice(pieces)}, {{'c': {rnd.choice(pieces)}}}]}}" for _ in range(20000)]
    texts += ["[" * n + "]" * n for n in (149, 190, 250)]
    plain = [literals.parse_literal(t) for t in texts]
    items = "{'key': '1', 'items': [" + ", ".join(["{'line': '1', 'price': None}"] * 40) + "]}"
    with monkeypatch.context() as patch:
        patch.setattr(literals, "_parse_plain", lambda text: literals._NOT_LITERAL)
        for text, value in zip(texts, plain):
            assert repr(literals.parse_literal(text)) == repr(value), text
        want = literals.parse_literal(items)
    monkeypatch.setattr(literals.ast, "parse", None)
    assert literals.parse_literal(items) == want
