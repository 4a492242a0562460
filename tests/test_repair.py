"""Repair of numbers that came in the wrong form, and of the quarantine that holds them."""

import math
import os
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from cartflow.plans import jobs
from cartflow.schema import EVENT_FIELDS
from cartflow.sources.tables import table_path
from tests import pyref

RECORD = "topic string, partition int, offset long, key binary, value binary"


def repair(name, value):
    """What plain Python makes of a misfitting value, or None."""
    number = isinstance(value, str) and re.fullmatch(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", value)
    if name == "quantity" and (number or isinstance(value, float)):
        exact = Decimal(str(value))
        return int(exact) if exact == exact.to_integral_value() and -(2**31) <= exact < 2**31 else None
    if name in ("unit_price", "total_amount", "discount_percentage") and number and math.isfinite(float(value)):
        return float(value)
    return None


def test_repaired_events_match_python_rules(spark, sf001):
    want = {}
    for rec in pq.read_table(table_path(sf001, "purchase_records")).to_pylist():
        fields, _, _, bad, reason = pyref.decode(rec["value"])
        obj, _ = pyref.load_object(rec["value"])
        mended = {name: repair(name, obj[name]) for name in bad}
        if reason == "bad_type" and None not in mended.values():
            want[(rec["partition"], rec["offset"])] = [mended.get(f, v) for f, v in zip(EVENT_FIELDS, fields, strict=True)]
    got = {(r["partition"], r["offset"]): [tuple(r[f]) if f == "location" and r[f] else r[f] for f in EVENT_FIELDS] for r in jobs.repair_quarantined_records(spark, sf001).collect()}
    assert len(want) > 10
    assert repr(sorted(got.items())) == repr(sorted(want.items()))
