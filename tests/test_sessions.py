"""Customers' visits against a plain-Python grouping."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from cartflow.plans import streams
from cartflow.sources.tables import table_path
from cartflow.streaming import jobs
from cartflow.streaming.sources import read_landed_events
from tests import pyref
from tests.landing import event, write_batch
from tests.test_topic_reports import _cents


def visits(rows, gap=dt.timedelta(minutes=30)):
    """Visits in rows of landed events, by customer and start."""
    bought, out = {}, []
    for r in rows:
        at, customer = pyref.parse_time(r["timestamp"]), r["customer_id"]
        if at and customer:
            bought.setdefault(customer, {})[at, repr({k: v for k, v in r.items() if k not in ("batch_id", "arrived_at")})] = _cents(r["total_amount"])
    for customer, own in bought.items():
        before = None
        for (at, _), cents in sorted(own.items(), key=lambda x: x[0]):
            if before is None or at - before >= gap:
                out.append([customer, at, at, 0, None])
            before = out[-1][2] = at
            out[-1][3] += 1
            out[-1][4] = out[-1][4] if cents is None else (out[-1][4] or 0) + cents
    return sorted(map(tuple, out), key=str)


def found(df):
    return sorted(((r.customer_id, r.started_at, r.ended_at, r.purchase_count, None if r.total_spent is None else round(r.total_spent * 100)) for r in df.collect()), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_visits_equal_those_of_plain_python(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    want = visits(pq.read_table(table_path(base, "purchase_events")).to_pylist())
    assert any(v[3] > 2 for v in want)
    assert found(streams.customer_sessions(spark, base)) == want


def test_late_and_repeated_purchases_join_visits(spark, scratch_dir):
    land, out, chk = (os.path.join(scratch_dir, d) for d in ("land", "out", "chk"))
    day = "2024-01-0"
    first = [event("a", f"{day}1T23:50:00Z", 1.0, 1), event("b", f"{day}2T00:30:00Z", 2.0, 1), event("c", f"{day}2T01:00:00Z", 4.0, 1)]
    later = [event("d", f"{day}2T00:15:00Z", 8.0, 2), event("a", f"{day}1T23:50:00Z", 1.0, 2), event("e", "junk", 1.0, 2)]

    def run():
        jobs.run_to_end(jobs.start_purchases(read_landed_events(spark, land, 1), out, chk, trigger=jobs.AVAILABLE_NOW))
        return [v[3:] for v in found(jobs.read_sessions(spark, out))]

    write_batch(land, 0, first)
    assert run() == [(1, 100), (1, 200), (1, 400)]
    write_batch(land, 1, later)
    assert run() == [(3, 1100), (1, 400)]
    # The second micro-batch runs again, as after a failure before its commit.
    for name in ("1", ".1.crc"):
        if os.path.exists(os.path.join(chk, "commits", name)):
            os.remove(os.path.join(chk, "commits", name))
    assert run() == [(3, 1100), (1, 400)]
    with pytest.raises(ValueError):
        jobs.read_sessions(spark, out, 90_000)


def test_alerts_are_raised_while_a_customer_is_silent(spark, scratch_dir):
    land, out, chk = (os.path.join(scratch_dir, d) for d in ("land", "out", "chk"))
    bought = lambda n, day, customer: event(f"{customer}{n}", f"2024-01-{day:02}T10:00:00Z", 1.0, n, customer_id=customer)

    def alerts():
        jobs.run_to_end(jobs.start_purchase_days(read_landed_events(spark, land, 1), out, chk, trigger=jobs.AVAILABLE_NOW))
        return sorted((r.customer_id, r.last_purchase_date.day, r.alert_date.day, r.returned_date and r.returned_date.day) for r in jobs.read_lapsed_customers(spark, out).collect())

    write_batch(land, 0, [bought(0, day, "a") for day in (1, 3, 4)] + [bought(1, 6, None)])
    assert alerts() == []
    write_batch(land, 1, [bought(2, 7, "b")])  # someone else buys, and time goes on
    assert alerts() == [("a", 4, 7, None)]
    write_batch(land, 2, [bought(3, 9, "a")])
    assert alerts() == [("a", 4, 7, 9)]
    write_batch(land, 3, [bought(4, 5, "a")])  # came late, and shows that there was no gap
    assert alerts() == [("a", 5, 8, 9)]
