"""Merged summaries against exact counts and ranks."""

import bisect
import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from cartflow.plans import streams
from cartflow.sources.tables import table_path
from tests import pyref
from tests.test_topic_reports import _cents


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reach_is_close_to_exact_figures(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    customers, amounts = {}, {}
    for r in pq.read_table(table_path(base, "purchase_events")).to_pylist():
        at = pyref.parse_time(r["timestamp"])
        if at:
            customers.setdefault(at.date(), set()).update({r["customer_id"]} - {None, ""})
            amounts.setdefault(at.date(), []).append(_cents(r["total_amount"]))
    found = {r.event_date: r for r in streams.customer_reach(spark, base).collect()}
    assert found.keys() == customers.keys()
    close = lambda a, b: abs(a - b) <= max(1, 0.05 * b)
    for day, row in found.items():
        week = set().union(*[customers.get(day - dt.timedelta(days=i), ()) for i in range(7)])
        assert close(row.customers, len(customers[day]))
        assert close(row.customers_7_days, len(week))
        known = sorted(a / 100 for a in amounts[day] if a is not None)
        for q, value in ((0.5, row.median_amount), (0.95, row.p95_amount)):
            if not known:
                assert value is None
                continue
            assert bisect.bisect_left(known, value) <= (q + 0.01) * len(known)
            assert bisect.bisect_right(known, value) >= (q - 0.01) * len(known)
