"""Python dict-literal payloads: parsing, inspection and conversion to row types.

Payloads are Python 3 literal expressions (single-quoted strings, ``True``,
``None``, tuples, trailing commas...), which no JVM parser reads. The helpers
here are small per-value functions used inside Arrow UDFs; the
UDFs are only applied to messages that matched a route, after Spark has
filtered, deduplicated and partitioned them.

Conversion rules to a destination field type:

* string: a str
* bigint/int/smallint/tinyint: an int, or a str of optional sign and ASCII
  decimal digits, within the type's range
* double/float: an int, a float, or a str holding a decimal number
* boolean: ``True`` or ``False``
* timestamp: a str ``YYYY-MM-DD HH:MM:SS`` with an optional ``.`` and 1 to 6
  digits, naming a real instant, read as UTC
* date: a str ``YYYY-MM-DD`` naming a real date
* array<t>: a list or tuple whose elements convert to t
* struct<...>: a dict of its fields converted alike, missing ones NULL
* ``None`` gives NULL for every type; anything else is a bad value.
"""

from __future__ import annotations

import ast
import datetime as dt
import json
import re
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from busflow.functions.sparse import spread
from busflow.session import ship_to_workers

# Error kinds of a payload against a destination schema, in the order they are checked.
PAYLOAD_ERRORS = ("no_payload", "payload_not_string", "not_literal", "not_dict",
                  "unknown_field", "missing_field", "bad_value")

_KIND_NAMES = {bool: "bool", int: "int", float: "float", str: "str", type(None): "none",
               list: "list", tuple: "tuple", dict: "dict", set: "set", bytes: "bytes",
               complex: "complex"}

_INT_TEXT = re.compile(r"[+-]?[0-9]+")
_DECIMAL_TEXT = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)")
_TIMESTAMP_TEXT = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,6}))?")
_DATE_TEXT = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})")

_INT_RANGES = {
    T.LongType: 63, T.IntegerType: 31, T.ShortType: 15, T.ByteType: 7,
}

_EPOCH, _SECOND = dt.datetime(1970, 1, 1), dt.timedelta(seconds=1)

_NOT_LITERAL = object()


class BadValue(Exception):
    """A value that does not convert to its destination type."""


# What keeps a literal from being JSON but for its quotes: other quotes, escapes, control characters, lone surrogates.
_NOT_PLAIN = re.compile('["\\\\\x00-\x1f\ud800-\udfff]')
_ONLY_JSON = ("null", "true", "false", "NaN", "Infinity")
#: Python refuses literals nested 200 deep; with fewer brackets than this, none is.
_MOST_BRACKETS = 150


def _parse_plain(text: str):
    """The value of a literal of plain strings, numbers, lists and dicts, read by the much faster JSON parser.

    ``_NOT_LITERAL`` for any other text, which may still be a literal.
    """
    if _NOT_PLAIN.search(text) or text.count("[") + text.count("{") > _MOST_BRACKETS:
        return _NOT_LITERAL
    parts = text.split("'")  # every second one is a string
    outside = "'".join(parts[::2])
    if any(word in outside for word in _ONLY_JSON):
        return _NOT_LITERAL
    parts[::2] = outside.replace("True", "true").replace("False", "false").replace("None", "null").split("'")
    try:
        return json.loads('"'.join(parts))
    except (ValueError, RecursionError):
        return _NOT_LITERAL


def parse_literal(text: str):
    """The value of a Python 3 literal, or ``_NOT_LITERAL``.

    Calls such as ``set()``, ``...`` and text after the literal, comments
    included, are not part of a literal.
    """
    value = _parse_plain(text)
    if value is not _NOT_LITERAL:
        return value
    try:
        tree = ast.parse(text.lstrip(" \t"), mode="eval")
        if any(isinstance(n, ast.Call) or (isinstance(n, ast.Constant) and n.value is Ellipsis)
               for n in ast.walk(tree)) or ("#" in text and _comment_after(tree.body, text.lstrip(" \t"))):
            return _NOT_LITERAL
        return ast.literal_eval(tree)
    except Exception:  # SyntaxError, ValueError, TypeError, MemoryError, RecursionError
        return _NOT_LITERAL


def _comment_after(node: ast.expr, text: str) -> bool:
    lines = re.split(r"\r\n|\r|\n", text)[node.end_lineno - 1:]
    lines[0] = lines[0].encode("utf-8", "surrogatepass")[node.end_col_offset:].decode("utf-8", "surrogatepass")
    return any("#" in line for line in lines)


def _int_text(value: int) -> str:
    """Decimal digits of an integer of any size (``str`` refuses very long ones)."""
    return format(Decimal(value), "f")


def kind_of(value) -> str:
    return _KIND_NAMES.get(type(value), type(value).__name__)


def value_text(value) -> str | None:
    """A str unchanged, an int in decimal, a float as its shortest round-trip text,
    a bool as True/False; other kinds have no text."""
    if isinstance(value, bool):
        return "True" if value else "False"
    if isinstance(value, (str, int)):
        return _clean(value) if isinstance(value, str) else _int_text(value)
    if isinstance(value, float):
        return repr(value)
    return None


def _clean(text: str) -> str:
    try:
        text.encode("utf-8")
        return text
    except UnicodeEncodeError:
        return text.encode("utf-8", "replace").decode("utf-8")


def _field_key(key) -> str:
    if isinstance(key, int) and not isinstance(key, bool):
        return _int_text(key)
    return _clean(key) if isinstance(key, str) else repr(key)


# ---------------------------------------------------------------- conversion

def to_wire_type(dtype: T.DataType) -> T.DataType:
    """The type a converted value travels in out of Python (timestamps as micros)."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return T.LongType()
    if isinstance(dtype, T.DateType):
        return T.IntegerType()
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(to_wire_type(dtype.elementType))
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, to_wire_type(f.dataType)) for f in dtype.fields])
    return dtype


def from_wire(col: Column, dtype: T.DataType) -> Column:
    """Inverse of ``to_wire_type`` as a JVM-side expression."""
    if isinstance(dtype, T.TimestampType):
        return F.timestamp_micros(col)
    if isinstance(dtype, T.TimestampNTZType):
        return F.timestamp_micros(col).cast("timestamp_ntz")
    if isinstance(dtype, T.DateType):
        return F.date_from_unix_date(col)
    if isinstance(dtype, T.ArrayType):
        if to_wire_type(dtype.elementType) == dtype.elementType:
            return col
        return F.transform(col, lambda x: from_wire(x, dtype.elementType))
    if isinstance(dtype, T.StructType):
        if to_wire_type(dtype) == dtype:
            return col
        return F.when(col.isNotNull(), F.struct(
            *[from_wire(col[f.name], f.dataType).alias(f.name) for f in dtype.fields]))
    return col


def supported(dtype: T.DataType) -> bool:
    if isinstance(dtype, (T.StringType, T.DoubleType, T.FloatType, T.BooleanType,
                          T.TimestampType, T.TimestampNTZType, T.DateType)):
        return True
    if type(dtype) in _INT_RANGES:
        return True
    if isinstance(dtype, T.ArrayType):
        return supported(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return all(supported(f.dataType) for f in dtype.fields)
    return False


def convert(value, dtype: T.DataType):
    """Convert a literal value to the wire form of ``dtype``; raises ``BadValue``."""
    if value is None:
        return None
    if isinstance(dtype, T.StringType):
        if isinstance(value, str):
            return _clean(value)
        raise BadValue
    bits = _INT_RANGES.get(type(dtype))
    if bits is not None:
        if isinstance(value, bool):
            raise BadValue
        if isinstance(value, int):
            number = value
        elif isinstance(value, str) and _INT_TEXT.fullmatch(value) \
                and len(value.lstrip("+-0")) < 20:  # more digits fit no integer type
            number = int(value)
        else:
            raise BadValue
        if -(1 << bits) <= number < (1 << bits):
            return number
        raise BadValue
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        if isinstance(value, bool):
            raise BadValue
        try:
            if isinstance(value, (int, float)):
                return float(value)
            if isinstance(value, str) and _DECIMAL_TEXT.fullmatch(value):
                return float(value)
        except OverflowError:
            raise BadValue from None
        raise BadValue
    if isinstance(dtype, T.BooleanType):
        if isinstance(value, bool):
            return value
        raise BadValue
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        match = _TIMESTAMP_TEXT.fullmatch(value) if isinstance(value, str) else None
        if not match:
            raise BadValue
        y, mo, d, h, mi, s, frac = match.groups()
        try:
            moment = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s))
        except ValueError:
            raise BadValue from None
        return (moment - _EPOCH) // _SECOND * 1_000_000 + (int(frac.ljust(6, "0")) if frac else 0)
    if isinstance(dtype, T.DateType):
        match = _DATE_TEXT.fullmatch(value) if isinstance(value, str) else None
        if not match:
            raise BadValue
        try:
            day = dt.date(*map(int, match.groups()))
        except ValueError:
            raise BadValue from None
        return (day - dt.date(1970, 1, 1)).days
    if isinstance(dtype, T.ArrayType):
        if not isinstance(value, (list, tuple)):
            raise BadValue
        return [convert(v, dtype.elementType) for v in value]
    if isinstance(dtype, T.StructType):
        if not isinstance(value, dict):
            raise BadValue
        names = set(dtype.names)
        if any(not isinstance(k, str) or k not in names for k in value):
            raise BadValue
        return {f.name: convert(value.get(f.name), f.dataType) for f in dtype.fields}
    raise BadValue


def conform_value(payload_state: str | None, payload: str | None, fields,
                  ignore_unknown: bool = False) -> tuple[str | None, dict | None]:
    """(error, converted row) of one payload against ``fields``.

    ``fields`` is a sequence of ``(name, DataType, required)``. Keys that are not
    among them are an error unless ``ignore_unknown``.
    """
    if payload_state == "missing":
        return "no_payload", None
    if payload_state != "string" or payload is None:
        return "payload_not_string", None
    value = parse_literal(payload)
    if value is _NOT_LITERAL:
        return "not_literal", None
    if not isinstance(value, dict):
        return "not_dict", None
    names = {name for name, _, _ in fields}
    if not ignore_unknown and not names.issuperset(value):
        return "unknown_field", None
    for name, _, required in fields:
        if required and value.get(name) is None:
            return "missing_field", None
    try:
        row = {name: convert(value.get(name), dtype) for name, dtype, _ in fields}
    except (BadValue, RecursionError):
        return "bad_value", None
    return None, row


def payload_fields(payload: str | None) -> tuple[str, list | None]:
    """(status, [(field, kind, value text)...]) of one payload string.

    status is ``ok``, ``not_literal`` or ``not_dict``; a repeated key keeps
    its last value, as the literal evaluation does.
    """
    if payload is None:
        return "not_literal", None
    value = parse_literal(payload)
    if value is _NOT_LITERAL:
        return "not_literal", None
    if not isinstance(value, dict):
        return "not_dict", None
    return "ok", [(_field_key(k), kind_of(v), value_text(v)) for k, v in value.items()]


# ---------------------------------------------------------------- UDFs

PAYLOAD_FIELDS_TYPE = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("fields", T.ArrayType(T.StructType([
        T.StructField("field", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("value", T.StringType()),
    ]))),
])


def _payload_fields(payloads: pa.Array) -> pa.Array:
    out = [payload_fields(p) for p in payloads.drop_null().to_pylist()]
    rows = [{"status": status, "fields": None if fields is None else [{"field": a, "kind": b, "value": c} for a, b, c in fields]}
            for status, fields in out]
    return spread(rows, payloads.is_valid(), to_arrow_type(PAYLOAD_FIELDS_TYPE), absent={"status": "not_literal"})


# Nondeterministic only to keep the optimizer from evaluating it twice.
_payload_fields_batch = F.arrow_udf(_payload_fields, PAYLOAD_FIELDS_TYPE).asNondeterministic()


def payload_fields_of(payload: Column) -> Column:
    """Struct ``status, fields: array<struct<field, kind, value>>`` of a payload column."""
    ship_to_workers()
    return _payload_fields_batch(payload)


def conform_udf(schemas: dict[int, list[tuple[str, T.DataType, bool]]],
                union: T.StructType, ignore_unknown: bool = False):
    """An Arrow UDF ``(route_keys, payload_state, payload) -> struct<error, error_key, rows>``.

    ``route_keys`` lists the routes a message matched, first match first. The
    payload is parsed once and converted for each of them. When any route
    fails, ``error``/``error_key`` name the first failing route and ``rows`` is
    NULL, so the message is quarantined once; otherwise ``rows`` holds one
    row per route in the route set's ``union`` struct (timestamps as micros).
    Rows without ``route_keys`` are left out and get NULL.
    """
    wire = T.StructType([T.StructField(f.name, to_wire_type(f.dataType)) for f in union.fields])
    result_type = T.StructType([T.StructField("error", T.StringType()),
                                T.StructField("error_key", T.IntegerType()),
                                T.StructField("rows", T.ArrayType(wire))])
    types = [(f.name, to_arrow_type(f.dataType)) for f in wire]
    ship_to_workers()

    def conform_batch(keys: pa.Array, states: pa.Array, payloads: pa.Array) -> pa.Array:
        errors, error_keys, absent, rows, ends = [], [], [], [], [0]
        for route_keys, state, payload in zip(*(column.to_pylist() for column in (keys, states, payloads))):
            error = error_key = None
            for key in route_keys or ():
                error, row = conform_value(state, payload, schemas[key], ignore_unknown)
                if error is not None:
                    error_key = key
                    del rows[ends[-1]:]
                    break
                rows.append(row)
            errors.append(error)
            error_keys.append(error_key)
            absent.append(route_keys is None or error is not None)
            ends.append(len(rows))
        # Field by field, which is several times faster than from a dict for each row.
        fields = [pa.array([row.get(name) for row in rows], dtype) for name, dtype in types]
        values = pa.StructArray.from_arrays(fields, fields=[pa.field(*t) for t in types])
        delivered = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values, mask=pa.array(absent, pa.bool_()))
        return pa.StructArray.from_arrays([pa.array(errors, pa.string()), pa.array(error_keys, pa.int32()), delivered],
                                          names=result_type.names)

    # Nondeterministic only to keep the optimizer from evaluating it twice.
    return F.arrow_udf(conform_batch, result_type).asNondeterministic()
