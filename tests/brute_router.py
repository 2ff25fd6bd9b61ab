"""A slow, single-process restatement of the router rules, for testing only.

It reads the tables with pyarrow and applies the envelope, matching and
conversion rules message by message with the standard library.
"""

from __future__ import annotations

import ast
import calendar
import datetime as dt
import json
import re
from collections import defaultdict

import pyarrow.parquet as pq

UTC = dt.timezone.utc


def _rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def first_deliveries(data_dir: str, table: str = "bus_messages") -> list[dict]:
    best: dict[str, dict] = {}
    for r in _rows(data_dir, table):
        cur = best.get(r["message_id"])
        if cur is None or r["received_at"] < cur["received_at"]:
            best[r["message_id"]] = r
    return list(best.values())


def routes(data_dir: str, route_set: str) -> list[dict]:
    rs = [r for r in _rows(data_dir, "route_specs") if r["route_set"] == route_set]
    return sorted(rs, key=lambda r: r["position"])


def _reject(name):
    raise ValueError(name)


def envelope(body: bytes | None):
    """(error, event_name, payload_state, payload)."""
    try:
        text = bytes(body).decode("utf-8")
    except (UnicodeDecodeError, TypeError):
        return "not_utf8", None, None, None
    try:
        obj = json.loads(text, parse_constant=_reject)
    except (ValueError, RecursionError):
        return "not_object", None, None, None
    if not isinstance(obj, dict):
        return "not_object", None, None, None
    if "event_name" not in obj:
        return "no_event_name", None, None, None
    name = obj["event_name"] if isinstance(obj["event_name"], str) else None
    if "payload" not in obj:
        return None, name, "missing", None
    if not isinstance(obj["payload"], str):
        return None, name, "not_string", None
    return None, name, "string", obj["payload"]


class Bad(Exception):
    pass


def _convert(v, t: str):
    if v is None:
        return None
    if t == "string":
        if type(v) is str:
            return v
        raise Bad
    if t == "bigint":
        if type(v) is int:
            n = v
        elif type(v) is str and re.fullmatch(r"[+-]?[0-9]+", v):
            n = int(v)
        else:
            raise Bad
        if not -2**63 <= n < 2**63:
            raise Bad
        return n
    if t == "double":
        if type(v) in (int, float):
            return float(v)
        if type(v) is str and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v):
            return float(v)
        raise Bad
    if t == "boolean":
        if type(v) is bool:
            return v
        raise Bad
    if t == "timestamp":
        m = re.fullmatch(r"(\d{4})-(\d\d)-(\d\d) (\d\d):(\d\d):(\d\d)(\.\d{1,6})?", v) if type(v) is str else None
        if not m or not v.isascii():
            raise Bad
        try:
            base = dt.datetime(*map(int, m.groups()[:6]))
        except ValueError:
            raise Bad from None
        micro = int(m.group(7)[1:].ljust(6, "0")) if m.group(7) else 0
        return dt.datetime.fromtimestamp(calendar.timegm(base.timetuple()), UTC).replace(
            microsecond=micro, tzinfo=None)
    if t == "array<string>":
        if type(v) in (list, tuple):
            return [_convert(x, "string") for x in v]
        raise Bad
    if t.startswith("struct<"):
        inner = [p.split(":") for p in t[len("struct<"):-1].split(",")]
        if type(v) is not dict or any(type(k) is not str or k not in dict(inner) for k in v):
            raise Bad
        return tuple(_convert(v.get(n), ty) for n, ty in inner)
    raise AssertionError(t)


def conform(state, payload, fields):
    """(error, {field: value})."""
    if state == "missing":
        return "no_payload", None
    if state != "string":
        return "payload_not_string", None
    try:
        value = ast.literal_eval(payload)
    except Exception:
        return "not_literal", None
    if type(value) is not dict:
        return "not_dict", None
    names = [f["name"] for f in fields]
    if any(type(k) is not str or k not in names for k in value):
        return "unknown_field", None
    if any(f["required"] and value.get(f["name"]) is None for f in fields):
        return "missing_field", None
    try:
        return None, {f["name"]: _convert(value.get(f["name"]), f["type"]) for f in fields}
    except Bad:
        return "bad_value", None


UNION = ("store", "qty", "at", "device", "reading", "ok", "account", "plan", "referrer", "reasons", "meta")


def router(data_dir: str, route_set: str = "main", fan_out: bool = False, since=None):
    """(rows, quarantine): rows are dicts with tag, message_id and the union fields."""
    rs = routes(data_dir, route_set)
    rows, quarantine = [], []
    for m in first_deliveries(data_dir):
        if since is not None and m["publish_time"] < since:
            continue
        err, name, state, payload = envelope(m["data"])
        if err:
            quarantine.append((m["message_id"], err, None, m["publish_time"]))
            continue
        matches = [r for r in rs if r["event_name"] == name]
        if not matches:
            continue
        if not fan_out:
            matches = matches[:1]
        out = []
        for r in matches:
            e, vals = conform(state, payload, r["fields"])
            if e:
                quarantine.append((m["message_id"], e, r["tag"], m["publish_time"]))
                out = None
                break
            row = {k: None for k in UNION}
            row.update(vals)
            row.update(tag=r["tag"], message_id=m["message_id"], publish_time=m["publish_time"])
            out.append(row)
        if out:
            rows.extend(out)
    return rows, quarantine


def payload_fields(data_dir: str):
    """(message_id, tag, {field: (kind, value)}) of first-match messages whose payload is a dict."""
    rs = routes(data_dir, "main")
    kinds = {bool: "bool", int: "int", float: "float", str: "str", type(None): "none", list: "list",
             tuple: "tuple", dict: "dict", set: "set", bytes: "bytes", complex: "complex"}
    out = []
    for m in first_deliveries(data_dir):
        err, name, state, payload = envelope(m["data"])
        if err or state != "string":
            continue
        matches = [r for r in rs if r["event_name"] == name]
        if not matches:
            continue
        try:
            value = ast.literal_eval(payload)
        except Exception:
            continue
        if type(value) is not dict:
            continue
        fields = {}
        for k, v in value.items():
            kind = kinds[type(v)]
            if type(v) is bool:
                text = str(v)
            elif type(v) in (str, int):
                text = str(v)
            elif type(v) is float:
                text = repr(v)
            else:
                text = None
            fields[k if type(k) is str else repr(k)] = (kind, text)
        out.append((m["message_id"], matches[0]["tag"], fields))
    return out


def counts_by(rows, key):
    c = defaultdict(int)
    for r in rows:
        c[key(r)] += 1
    return dict(c)
