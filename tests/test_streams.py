"""Stream jobs: late data, output modes, restarts and replayed micro-batches."""

import datetime as dt
import os

from pyspark.sql import functions as F

from cartflow.operators.aggregates import category_breakdown, daily_figures, daily_summary
from cartflow.operators.lateness import window_totals_by_lateness, with_lateness_flag
from cartflow.streaming import jobs
from cartflow.streaming.sources import read_landed_events, read_record_files, stored_table
from tests.landing import event, write_batch

T = "2024-01-15T"


def _late_data_landing(folder):
    write_batch(folder, 0, [event("a", T + "10:00:10Z", 1.0, 0)])
    write_batch(folder, 1, [event("b", T + "10:30:00Z", 2.0, 1)])
    write_batch(folder, 2, [event("c", T + "10:00:20Z", 3.0, 2)])
    write_batch(folder, 3, [event("d", T + "10:00:30Z", 4.0, 3), event("e", T + "10:25:00Z", 5.0, 3)])


def _stream(spark, folder):
    return read_landed_events(spark, folder, max_files_per_trigger=1)


def _minutes(rows):
    return sorted((r["window_start"].strftime("%H:%M"), r["window_count"]) for r in rows)


def test_watermarked_windows_emit_only_closed_windows(spark, scratch_dir):
    land = os.path.join(scratch_dir, "land")
    _late_data_landing(land)
    out, chk = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "chk")
    jobs.run_to_end(jobs.start_window_totals_watermarked(_stream(spark, land), out, chk))
    rows = spark.read.parquet(f"{out}/windows").collect()
    # Batch 2's 10:00:20 is judged against the previous batch's watermark and counts;
    # batch 3's 10:00:30 arrives after the watermark reached 10:20 and is dropped.
    assert _minutes(rows) == [("10:00", 2)]


def test_late_rows_and_totals_come_from_one_decision(spark, scratch_dir):
    land = os.path.join(scratch_dir, "land")
    _late_data_landing(land)
    flagged = with_lateness_flag(spark.read.parquet(land))
    # Batch 1 saw 10:30, which closes all minutes that end by 10:20.
    assert sorted(r["event_id"] for r in flagged.where("late").collect()) == ["c", "d"]
    totals = {r["window_start"].strftime("%H:%M"): (r["on_time_total"], r["late_total"], r["late_count"]) for r in window_totals_by_lateness(flagged).collect()}
    assert totals == {"10:00": (1.0, 7.0, 2), "10:25": (5.0, 0.0, 0), "10:30": (2.0, 0.0, 0)}


def test_repeated_ids_go_while_they_are_remembered(spark, scratch_dir):
    land = os.path.join(scratch_dir, "land")
    write_batch(land, 0, [event("a", T + "10:00:10Z", 1.0, 0), event("a", T + "10:00:10Z", 1.0, 0), event(None, T + "10:00:10Z", 1.0, 0)])
    write_batch(land, 1, [event("a", T + "10:00:10Z", 1.0, 1), event("b", T + "10:01:00Z", 2.0, 1), event(None, "no time", 1.0, 1)])
    out, chk = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "chk")
    jobs.run_to_end(jobs.start_drop_duplicates(_stream(spark, land), out, chk))
    assert sorted(str(r["event_id"]) for r in spark.read.parquet(f"{out}/events").collect()) == ["None", "None", "a", "b"]


def test_a_stream_reads_a_table_of_one_file_or_of_many(spark, scratch_dir, sf0001):
    events = spark.read.parquet(os.path.join(sf0001, "purchase_events.parquet"))
    events.repartition(3).write.parquet(os.path.join(scratch_dir, "purchase_events.parquet"))
    for folder in (sf0001, scratch_dir):
        stream = read_landed_events(spark, stored_table(folder, "purchase_events"))
        out = os.path.join(scratch_dir, f"out{folder == sf0001}")
        jobs.run_to_end(jobs.start_running_total(stream, out, out + "-checkpoint"))
        assert spark.read.parquet(f"{out}/emitted").agg(F.max("event_count")).first()[0] == events.count()


def test_daily_stats_resume_from_checkpoint(spark, scratch_dir):
    land = os.path.join(scratch_dir, "land")
    write_batch(land, 0, [event("a", T + "10:00:00Z", 10.5, 0), event("b", "2024-01-16T01:00:00Z", 1.25, 0)])
    write_batch(land, 1, [event("c", "2024-01-16T02:00:00Z", 2.0, 1), event(None, "bad", 7.0, 1)])
    out, chk = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "chk")
    schema = "event_date date, daily_total double, transaction_count bigint, avg_transaction_amount double, max_transaction_amount double, min_transaction_amount double"
    from pyspark.sql.types import _parse_datatype_string

    jobs.run_to_end(jobs.start_daily_stats(_stream(spark, land), out, chk))
    write_batch(land, 2, [event("d", T + "11:00:00Z", 5.0, 2), event("a", T + "10:00:00Z", 10.5, 2)])
    jobs.run_to_end(jobs.start_daily_stats(_stream(spark, land), out, chk))
    got = jobs.read_latest_emitted(spark, out, ["event_date"], _parse_datatype_string(schema)).collect()
    want = daily_figures(spark.read.parquet(land)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)
    emitted = spark.read.parquet(f"{out}/emitted")
    # The third micro-batch only touched 2024-01-15.
    assert [str(r[0]) for r in emitted.where(F.col("micro_batch") == 2).select("event_date").collect()] == ["2024-01-15"]


def test_category_breakdown_stream_matches_table(spark, scratch_dir):
    land = os.path.join(scratch_dir, "land")
    write_batch(land, 0, [event("a", T + "10:00:00Z", 1.0, 7, "Home"), event("b", T + "10:00:01Z", 2.0, 7, "home")])
    write_batch(land, 1, [event("c", T + "10:00:02Z", float("nan"), 8, None), event("d", T + "10:00:03Z", 4.0, 8, " Home")])
    out, chk = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "chk")
    jobs.run_to_end(jobs.start_category_breakdown(_stream(spark, land), out, chk))
    got = sorted(
        ((r["batch_id"], r["product_category"], r["category_total"], r["transaction_count"])
         for r in jobs.read_category_breakdown(spark, out).collect()),
        key=str,
    )
    assert got == sorted([(7, "Home", 1.0, 1), (7, "home", 2.0, 1), (8, None, None, 1), (8, " Home", 4.0, 1)], key=str)


def test_running_total_stream(spark, scratch_dir):
    land = os.path.join(scratch_dir, "land")
    write_batch(land, 0, [event("a", T + "10:00:00Z", 1.1, 1), event("b", T + "10:00:00Z", 2.2, 1)])
    write_batch(land, 1, [event("c", T + "10:00:00Z", float("inf"), 2), event("a", T + "10:00:00Z", 1.1, 2)])
    out, chk = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "chk")
    jobs.run_to_end(jobs.start_running_total(_stream(spark, land), out, chk))
    from pyspark.sql.types import _parse_datatype_string

    row = jobs.read_latest_emitted(spark, out, [], _parse_datatype_string("total_amount_sum double, event_count bigint")).collect()
    assert [tuple(r) for r in row] == [(4.4, 4)]


def test_consumer_report_over_record_files(spark, scratch_dir, sf0001):
    records = os.path.join(sf0001, "purchase_records.parquet")
    folder = os.path.join(scratch_dir, "topic")
    os.makedirs(folder)
    os.symlink(records, os.path.join(folder, "part-0.parquet"))
    out, chk = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "chk")
    jobs.run_to_end(jobs.start_consumer_report(read_record_files(spark, folder), out, chk, trigger=jobs.AVAILABLE_NOW))
    report = jobs.read_consumer_report(spark, out)
    rows = report.collect()
    by_step = {}
    for r in rows:
        by_step.setdefault(r["batch_id"], set()).add(r["running_total"])
    assert all(len(v) == 1 for v in by_step.values())
    steps = sorted(by_step)
    totals = [next(iter(by_step[s])) for s in steps]
    assert totals == sorted(totals) or min(r["daily_total"] or 0 for r in rows) < 0
    assert len(rows) >= len(steps)
