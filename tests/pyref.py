"""Plain-Python statements of the decoding rules, used as brute-force references in tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

from cartflow.schema import EVENT_SCHEMA

_SHAPE = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?")
TEXT, INT, DOUBLE, BOOL, LOC = "text", "int", "double", "bool", "location"


def _kind(field):
    name = field.dataType.typeName()
    return {"string": TEXT, "integer": INT, "double": DOUBLE, "boolean": BOOL, "struct": LOC}[name]


KINDS = [(f.name, _kind(f)) for f in EVENT_SCHEMA.fields]


def parse_time(text):
    if text is None or not _SHAPE.fullmatch(text):
        return None
    t = text
    if t.endswith("Z"):
        t = t[:-1] + "+00:00"
    elif not re.search(r"[+-]\d{2}:\d{2}$", t):
        t = t + "+00:00"
    try:
        return dt.datetime.fromisoformat(t).astimezone(dt.timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def _fit(kind, v):
    """(value, fits) for one JSON value against a field kind; JSON null fits as None."""
    if v is None:
        return None, True
    if kind == TEXT:
        if isinstance(v, str):
            return v, True
        if isinstance(v, int) and not isinstance(v, bool):
            return str(v), True
        return None, False
    if kind == INT:
        if isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31:
            return v, True
        return None, False
    if kind == DOUBLE:
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return float(v), True
        return None, False
    if kind == BOOL:
        return (v, True) if isinstance(v, bool) else (None, False)
    if isinstance(v, dict):
        c, ok1 = _fit(TEXT, v.get("country"))
        y, ok2 = _fit(TEXT, v.get("city"))
        return (c, y), ok1 and ok2
    return None, False


def load_object(value: bytes | None):
    """The JSON object a value holds, or a reason it holds none: 'empty' / 'malformed'."""
    if value is None or len(value) == 0:
        return None, "empty"
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return None, "malformed"
    if not isinstance(obj, dict):
        return None, "malformed"
    return obj, None


def decode(value: bytes | None):
    """(17 field values, event_timestamp, event_date, bad field names, reason)."""
    obj, reason = load_object(value)
    if obj is None:
        return [None] * len(KINDS), None, None, [], reason
    out, bad = [], []
    for name, kind in KINDS:
        v, ok = _fit(kind, obj.get(name))
        out.append(v)
        if not ok:
            bad.append(name)
    ts = parse_time(out[1])
    return out, ts, ts.date() if ts else None, bad, ("bad_type" if bad else None)


def bad_numbers(obj) -> list[str]:
    names = []
    for name in ("unit_price", "total_amount", "discount_percentage"):
        v = obj.get(name)
        if isinstance(v, float) and (math.isnan(v) or math.isinf(v)):
            names.append(name)
    return names
