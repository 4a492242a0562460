"""Topic-based reports against a brute-force computation over the decoded records in plain Python."""

import collections
import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from cartflow.plans import streams
from cartflow.sources.tables import table_path
from tests import pyref

EPOCH = dt.datetime(2026, 1, 1)


def _cents(x):
    if x is None or math.isnan(x) or math.isinf(x):
        return None
    return int(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) * 100)


def _decoded(sf):
    rows = []
    for rec in pq.read_table(table_path(sf, "purchase_records")).to_pylist():
        fields, ts, day, _, _ = pyref.decode(rec["value"])
        arrived = rec["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        step = int((arrived - EPOCH).total_seconds() * 1_000_000) // 10_000_000
        rows.append({"event_id": fields[0], "amount": _cents(fields[9]), "date": day, "step": step})
    return rows


def test_daily_stats_from_topic(spark, sf001):
    days = collections.defaultdict(list)
    ids = collections.Counter()
    for r in _decoded(sf001):
        ids[r["date"]] += r["event_id"] is not None
        days[r["date"]].append(r["amount"])
    got = {r["event_date"]: r for r in streams.daily_stats_from_topic(spark, sf001).collect()}
    assert set(got) == set(days)
    for d, amounts in days.items():
        known = [a for a in amounts if a is not None]
        row = got[d]
        assert row["transaction_count"] == ids[d]
        if known:
            assert round(row["daily_total"] * 100) == sum(known)
            assert round(row["max_transaction_amount"] * 100) == max(known)
            assert round(row["min_transaction_amount"] * 100) == min(known)
            assert math.isclose(row["avg_transaction_amount"], sum(known) / 100 / len(known), rel_tol=1e-12)
        else:
            assert row["daily_total"] is None


def test_consumer_report(spark, sf001):
    cells = collections.defaultdict(lambda: [None, 0])
    steps = collections.Counter()
    for r in _decoded(sf001):
        c = cells[(r["step"], r["date"])]
        if r["amount"] is not None:
            c[0] = (c[0] or 0) + r["amount"]
        c[1] += r["event_id"] is not None
        steps[r["step"]] += r["amount"] or 0
    running, upto = 0, {}
    for s in sorted(steps):
        running += steps[s]
        upto[s] = running
    want = sorted(((s, d, t, n, upto[s]) for (s, d), (t, n) in cells.items()), key=str)
    got = sorted(
        (
            (r["batch_id"], r["event_date"], None if r["daily_total"] is None else round(r["daily_total"] * 100), r["transaction_count"], round(r["running_total"] * 100))
            for r in streams.purchase_consumer_report(spark, sf001).collect()
        ),
        key=str,
    )
    assert got == want
