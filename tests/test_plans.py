"""Physical-plan properties: column pruning, filter pushdown, partition pruning, map-side top-k limits."""

import contextlib
import io
import os
import re

from cartflow.plans import tables
from cartflow.sources.tables import purchase_records


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_daily_stats_reads_only_the_columns_it_needs(spark, sf001):
    plan = _plan(tables.daily_stats(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(set(re.findall(r"(\w+):", s)) == {"event_id", "timestamp", "total_amount"} for s in schemas)


def test_repeated_id_report_pushes_its_filter_into_the_scan(spark, sf001):
    plan = _plan(tables.duplicate_events(spark, sf001))
    assert "PushedFilters: [IsNotNull(event_id)]" in plan


def test_top_k_per_batch_limits_rows_before_the_shuffle(spark, sf001):
    plan = _plan(tables.preview_details(spark, sf001))
    limit = plan.index("WindowGroupLimit")
    exchange = plan.index("Exchange")
    # Formatted plans list operators top-down: a limit below the exchange appears after it.
    assert plan.count("WindowGroupLimit") >= 2 and plan.rindex("WindowGroupLimit") > exchange > limit


def test_category_totals_aggregate_partially_before_the_shuffle(spark, sf001):
    plan = _plan(tables.category_breakdown(spark, sf001))
    assert plan.count("HashAggregate") >= 2
    assert "partial_sum" in plan


def test_running_totals_use_bucketed_windows(spark, sf001):
    plan = _plan(tables.running_total_by_batch(spark, sf001))
    assert "hashpartitioning(_bucket" in plan
    # The only all-in-one-task step orders the per-bucket sums (one row per day of batches).
    singles = [m.start() for m in re.finditer(r"Exchange SinglePartition|SinglePartition", plan)]
    assert len(singles) <= 2
    assert "_bucket_sum" in plan
