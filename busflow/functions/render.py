"""Render rows as Python dict-literal payloads and wrap them in JSON envelopes.

Everything here is a JVM-side Column expression; publishing a table is a
shuffle-free projection.

A value is written as a single-quoted Python string. Only the characters that
would change or break a Python 3 string literal are escaped: the backslash,
the single quote, newline, carriage return and NUL (a literal may not hold a
raw NUL byte). Evaluating the payload returns exactly the original strings;
all other Unicode is kept as is and travels as UTF-8.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busflow.functions.envelopes import build_envelope
from busflow.functions.text import encode_utf8
from busflow.functions.timefmt import utc_seconds_text

# Escapes applied to string values, in this order (the backslash must come first).
PY_STRING_ESCAPES = (
    ("\\", "\\\\"),
    ("'", "\\'"),
    ("\n", "\\n"),
    ("\r", "\\r"),
    ("\x00", "\\x00"),
)


def py_string_literal(text: Column) -> Column:
    """A Python single-quoted literal of a string column; NULL gives ``None``."""
    escaped = text
    for raw, repl in PY_STRING_ESCAPES:
        escaped = F.replace(escaped, F.lit(raw), F.lit(repl))
    return F.coalesce(F.concat(F.lit("'"), escaped, F.lit("'")), F.lit("None"))


def text_value(col: Column) -> Column:
    """The text a field is published as: timestamps as UTC seconds, numbers in decimal."""
    return col.cast("string")


def render_payload(fields: list[tuple[str, Column]]) -> Column:
    """``{'k1': 'v1', 'k2': None, ...}`` with every non-NULL value quoted."""
    parts = []
    for i, (name, value) in enumerate(fields):
        key = "'" + name.replace("\\", "\\\\").replace("'", "\\'") + "': "
        parts.append(F.lit(("" if i == 0 else ", ") + key))
        parts.append(py_string_literal(value))
    return F.concat(F.lit("{"), *parts, F.lit("}"))


def timestamp_text(ts: Column) -> Column:
    return utc_seconds_text(ts)


def envelope_body(event_name: Column, payload: Column) -> Column:
    """UTF-8 bytes of the JSON envelope."""
    return encode_utf8(build_envelope(event_name, payload))


def format_timestamps(df: DataFrame, time_col: str, out: str) -> DataFrame:
    """Add ``out``: the instant as UTC ``YYYY-MM-DD HH:MM:SS``, truncated to the second."""
    return df.withColumn(out, timestamp_text(F.col(time_col)))


def render_payloads(df: DataFrame, fields: list[tuple[str, Column]], out: str = "payload") -> DataFrame:
    """Add ``out``: the rows as single-quoted Python dict literals (values quoted, NULL as None)."""
    return df.withColumn(out, render_payload(fields))


def build_envelopes(df: DataFrame, name_col: str = "event_name", payload_col: str = "payload",
                    out: str = "envelope") -> DataFrame:
    """Add ``out``: the compact JSON envelope of a name and a payload string."""
    return df.withColumn(out, build_envelope(F.col(name_col), F.col(payload_col)))
