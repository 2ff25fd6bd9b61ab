"""JSON envelopes: ``{"event_name": ..., "payload": "<python dict literal>"}``.

Parsing is strict RFC 8259: the body must be exactly one JSON object, with
only JSON whitespace around it. Spark's own JSON readers accept trailing text
and reject repeated keys, so the validation runs in an Arrow UDF over the standard library parser; everything around it stays JVM-side.

Outcome columns (``error`` is NULL for a usable envelope):

* ``error``: ``not_utf8``, ``not_object`` or ``no_event_name``
* ``event_name``: the value when it is a JSON string, else NULL
* ``payload_state``: ``string``, ``missing`` or ``not_string``
* ``payload``: the payload string, or NULL
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from busflow.functions.text import decode_utf8
from busflow.session import ship_to_workers

ENVELOPE_TYPE = T.StructType([
    T.StructField("error", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("payload_state", T.StringType()),
    T.StructField("payload", T.StringType()),
])

ENVELOPE_ERRORS = ("not_utf8", "not_object", "no_event_name")


def _reject_constant(name: str):
    raise ValueError(f"non-standard JSON constant {name}")


# No number is ever used, so integers of any length pass without conversion.
_DECODER = json.JSONDecoder(parse_constant=_reject_constant, parse_int=lambda _: 0)


def _clean(text: str) -> str:
    """Strings leaving Python must be valid UTF-8; lone surrogates become '?'."""
    try:
        text.encode("utf-8")
        return text
    except UnicodeEncodeError:
        return text.encode("utf-8", "replace").decode("utf-8")


def classify_envelope(text: str | None) -> tuple[str | None, str | None, str | None, str | None]:
    """(error, event_name, payload_state, payload) for one decoded body."""
    if text is None:
        return ("not_utf8", None, None, None)
    try:
        obj = _DECODER.decode(text)
    except (ValueError, RecursionError):
        return ("not_object", None, None, None)
    if not isinstance(obj, dict):
        return ("not_object", None, None, None)
    if "event_name" not in obj:
        return ("no_event_name", None, None, None)
    name = obj["event_name"]
    name = _clean(name) if isinstance(name, str) else None
    if "payload" not in obj:
        return (None, name, "missing", None)
    payload = obj["payload"]
    if not isinstance(payload, str):
        return (None, name, "not_string", None)
    return (None, name, "string", _clean(payload))


def _classify(texts: pa.Array) -> pa.Array:
    columns = zip(*map(classify_envelope, texts.to_pylist())) if len(texts) else [[]] * len(ENVELOPE_TYPE)
    return pa.StructArray.from_arrays([pa.array(column, pa.string()) for column in columns], names=ENVELOPE_TYPE.names)


# Marked nondeterministic so the optimizer never copies the call into pushed-down
# filters, which would parse every body twice.
_classify_batch = F.arrow_udf(_classify, ENVELOPE_TYPE).asNondeterministic()


def parse_envelopes(df: DataFrame, data_col: str = "data") -> DataFrame:
    """Add the flat envelope columns ``error, event_name, payload_state, payload``."""
    ship_to_workers()
    return (df.withColumn("_envelope", _classify_batch(decode_utf8(F.col(data_col))))
            .withColumns({name: F.col("_envelope")[name] for name in ENVELOPE_TYPE.names}).drop("_envelope"))


def build_envelope(event_name: Column, payload: Column) -> Column:
    """Compact JSON text ``{"event_name":...,"payload":...}``."""
    return F.to_json(F.struct(event_name.alias("event_name"), payload.alias("payload")))
