"""Merging of landed files: readers see every row once, whatever happens in between."""

import os

import pytest
from pyspark.sql import functions as F

from cartflow.operators.aggregates import daily_figures
from cartflow.operators.enrich import with_event_time
from cartflow.plans import jobs
from cartflow.plans.compaction import LandedTable, describe_landed
from cartflow.schema import LANDED_SCHEMA
from cartflow.sources.tables import purchase_events


def rows(df):
    return sorted(map(repr, df.select(*LANDED_SCHEMA.names).collect()))


def test_landing_merging_and_replaying_keep_every_row_once(spark, sf0001, scratch_dir, monkeypatch):
    events, table = purchase_events(spark, sf0001), LandedTable(spark, os.path.join(scratch_dir, "landed"))
    assert table.read().count() == 0
    parts = [events.where(F.pmod(F.col("batch_id"), F.lit(4)) == i) for i in range(4)]
    for part in parts[:2]:
        table.land(part)
    table.merge()
    table.merge()
    for part in [parts[2], parts[0], parts[3]]:  # the second is merged already
        table.land(part)
    assert rows(table.read()) == rows(events)

    reader = table.read()
    monkeypatch.setattr(table.merges, "publish", lambda write: (_ for _ in ()).throw(KeyboardInterrupt))
    with pytest.raises(KeyboardInterrupt):
        table.merge()
    assert rows(table.read()) == rows(events)
    monkeypatch.undo()
    table.merge()
    assert rows(reader) == rows(table.read()) == rows(events)

    # A batch that lands again with other rows loses its old ones, also those of other dates.
    batch = events.where("event_id is not null").first()
    changed = events.where(F.col("batch_id") == batch.batch_id).limit(1).withColumn("timestamp", F.lit("2027-01-01T00:00:00Z"))
    table.land(changed)
    want = rows(events.where(F.col("batch_id") != batch.batch_id).unionByName(changed))
    assert rows(table.read()) == want
    table.merge()
    assert rows(table.read()) == want
    assert {r.file_count for r in describe_landed(table).collect()} == {1}


def test_merged_table_is_described_by_date(spark, sf0001):
    found = {r.event_date: (r.row_count, r.batch_count, r.first_batch_id, r.last_batch_id, r.daily_total, r.file_count) for r in jobs.compact_landed_batches(spark, sf0001).collect()}
    days = with_event_time(purchase_events(spark, sf0001)).groupBy("event_date").agg(F.count("*"), F.count_distinct("batch_id"), F.min("batch_id"), F.max("batch_id"))
    totals = {r.event_date: r.daily_total for r in daily_figures(purchase_events(spark, sf0001)).collect()}
    assert found == {r[0]: (*r[1:], totals[r[0]], 1) for r in days.collect()}
