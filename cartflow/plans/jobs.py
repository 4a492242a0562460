"""Jobs that keep stored tables: reports, landing, reprocessing, upserts, ledgers, generation.

Each takes ``(spark, base_dir)``, writes under a fresh folder of the
session's checkpoint folder, and returns what it wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.operators.audit import audit_landing, trace_records
from cartflow.operators.lateness import window_totals_by_lateness, with_lateness_flag
from cartflow.operators.quality import validate
from cartflow.operators.running import batch_bucket
from cartflow.plans import erasure, stores
from cartflow.plans.compaction import LandedTable, describe_landed
from cartflow.plans.tables import REPORT_AS_OF
from cartflow.plans.workspace import run_dir
from cartflow.sources.codec import DAILY_FIELDS, decode_events, encode_events
from cartflow.sources.generate import generate_purchase_stream, generate_purchases
from cartflow.sources.tables import PURCHASE_EVENTS, PURCHASE_RECORDS, price_bands, prior_ledger, purchase_events, purchase_records
from cartflow.sources.versions import read_current
from cartflow.streaming import jobs
from cartflow.streaming.sinks import write_records
from cartflow.streaming.sources import read_landed_events, read_record_files, stored_table

# Dates recomputed by the reprocessing job when no range is given.
REPROCESS_FROM = "2026-03-10"
REPROCESS_TO = "2026-03-12"
# Customers erased when none are named.
ERASED_CUSTOMERS = ("customer_4242",)
GENERATOR_SEED = 42
GENERATOR_START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
PRODUCER_RATE = 1.0


def batch_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes each landed batch's report (summary, preview, categories, total line); returns the summaries."""
    root = run_dir(spark, "batch_report")
    events = read_landed_events(spark, stored_table(base_dir, PURCHASE_EVENTS))
    query = jobs.start_batch_report(events, f"{root}/out", f"{root}/checkpoint", trigger=jobs.AVAILABLE_NOW)
    jobs.run_to_end(query)
    return stores.publish_batch_report(spark, f"{root}/out", f"{root}/report", as_of=REPORT_AS_OF)


def land_topic(spark: SparkSession, base_dir: str, job: str) -> str:
    """Lands the topic's events under a new folder: ``landed`` and ``quarantine``."""
    root = run_dir(spark, job)
    records = read_record_files(spark, stored_table(base_dir, PURCHASE_RECORDS))
    query = jobs.start_landing(records, f"{root}/parts", f"{root}/quarantine", f"{root}/checkpoint", trigger=jobs.AVAILABLE_NOW, erased_dir=f"{root}/erased")
    jobs.run_to_end(query)
    stores.publish_landed(spark, f"{root}/parts", f"{root}/landed")
    return root


def land_purchase_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lands valid topic events once each, partitioned by event date; quarantines the rest."""
    return stores.public_layout(read_current(spark, f"{land_topic(spark, base_dir, 'land_purchase_events')}/landed"))


def erase_customers(spark: SparkSession, base_dir: str, customers: tuple[str, ...] = ERASED_CUSTOMERS) -> DataFrame:
    """Lands the topic, then erases customers from all that was stored; returns the landed table without them."""
    root = land_topic(spark, base_dir, "erase_customers")
    erasure.erase_customers(spark, customers, f"{root}/parts", f"{root}/quarantine", f"{root}/erased")
    stores.publish_landed(spark, f"{root}/parts", f"{root}/landed")
    return stores.public_layout(read_current(spark, f"{root}/landed"))


def landing_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lands the topic and accounts for each of its messages from what was stored; lost ones are listed in a table of their own."""
    root = land_topic(spark, base_dir, "landing_audit")
    traced = trace_records(purchase_records(spark, base_dir), read_current(spark, f"{root}/landed"), spark.read.parquet(f"{root}/quarantine"))
    traced.write.partitionBy("outcome").parquet(f"{root}/traced")
    return audit_landing(spark.read.parquet(f"{root}/traced"))


def reprocess_dates(spark: SparkSession, base_dir: str, from_date: str = REPROCESS_FROM, to_date: str = REPROCESS_TO) -> DataFrame:
    """Recomputes the daily statistics of a date range from the topic, overwriting only those dates."""
    table = f"{run_dir(spark, 'reprocess_dates')}/daily_stats"
    stores.reprocess_dates(decode_events(purchase_records(spark, base_dir), fields=DAILY_FIELDS), from_date, to_date, table)
    return stores.read_dates(spark, table, from_date, to_date)


def daily_stats_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merges the landed batches into a whole-day statistics table keyed by event date."""
    root = run_dir(spark, "daily_stats_upsert")
    events = read_landed_events(spark, stored_table(base_dir, PURCHASE_EVENTS))
    jobs.run_to_end(jobs.start_daily_upsert(events, f"{root}/store", f"{root}/checkpoint", trigger=jobs.AVAILABLE_NOW))
    return stores.read_daily_stats_table(spark, f"{root}/store")


def resume_running_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Continues a stopped run's running total from its ledger over the newly landed batches."""
    root = run_dir(spark, "resume_running_total")
    ledger = prior_ledger(spark, base_dir)
    events = read_landed_events(spark, stored_table(base_dir, PURCHASE_EVENTS))
    jobs.run_to_end(jobs.start_ledger(events, f"{root}/ledger", f"{root}/checkpoint", trigger=jobs.AVAILABLE_NOW))
    written = spark.read.parquet(f"{root}/ledger")
    return stores.resumed_running_total(ledger, new_ledger=written)


def _generator_size(spark: SparkSession, base_dir: str) -> int:
    """Load tests generate as many events as the landed table holds."""
    return purchase_events(spark, base_dir).count()


def generate_purchases_like_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """A repeatable synthetic table as large as the landed events, drawn from the price bands."""
    n = _generator_size(spark, base_dir)
    return generate_purchases(spark, n, GENERATOR_SEED, GENERATOR_START, price_bands(spark, base_dir))


def purchase_stream_generator(spark: SparkSession, base_dir: str, rate: float = 1000.0) -> DataFrame:
    """Runs the generated purchase stream until its cap and returns what it emitted.

    The cap is the landed table's size. A trigger each second emits ``rate``
    events, whose event times are ``1 / rate`` seconds apart.
    """
    n = _generator_size(spark, base_dir)
    root = run_dir(spark, "purchase_stream_generator")
    stream = generate_purchase_stream(spark, rate, n, GENERATOR_SEED, GENERATOR_START, price_bands(spark, base_dir), rows_per_batch=max(1, int(rate)))
    query = (
        stream.writeStream.format("parquet")
        .option("path", f"{root}/events")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(processingTime="1 second")
        .start()
    )
    try:
        jobs.wait_for_rows(query, n)
    finally:
        query.stop()
    return spark.read.parquet(f"{root}/events")


def purchase_producer(spark: SparkSession, base_dir: str, rate: float = PRODUCER_RATE) -> DataFrame:
    """Generates events at a set rate up to a cap, encodes each as a keyed message and publishes it.

    Publishes to a folder standing in for the topic; ``write_records`` with
    Kafka options publishes to a broker instead.
    """
    n = _generator_size(spark, base_dir)
    root = run_dir(spark, "purchase_producer")
    events = generate_purchases(spark, n, GENERATOR_SEED, GENERATOR_START, price_bands(spark, base_dir), rate=rate)
    write_records(encode_events(events), fmt="parquet", path=f"{root}/topic")
    return spark.read.parquet(f"{root}/topic")


def encode_purchase_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encodes the landed events as keyed JSON messages and publishes them to a folder standing in for the topic."""
    root = run_dir(spark, "encode_purchase_events")
    write_records(encode_events(purchase_events(spark, base_dir)), fmt="parquet", path=f"{root}/topic")
    return spark.read.parquet(f"{root}/topic")


def _split_late(spark: SparkSession, base_dir: str, job: str) -> tuple[DataFrame, DataFrame]:
    """All timed events with their lateness, and the late ones as written to an output of their own."""
    flagged = with_lateness_flag(purchase_events(spark, base_dir))
    path = f"{run_dir(spark, job)}/late"
    flagged.where("late").drop("window", "late").write.parquet(path)
    return flagged, spark.read.parquet(path)


def window_totals_split_late(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-minute sales as they stood when each window closed, next to what came too late; keeps the late purchases."""
    return window_totals_by_lateness(_split_late(spark, base_dir, "window_totals_split_late")[0])


def late_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The purchases that came more than ten minutes after their minute was over."""
    return _split_late(spark, base_dir, "late_purchases")[1]


def validate_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed event with the rules it breaks; valid and invalid rows are written to folders of their own."""
    return stores.write_by_outcome(validate(purchase_events(spark, base_dir)), f"{run_dir(spark, 'validate_events')}/events", F.size("violations") == 0)


def quarantine_undecodable_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sets the topic's records aside that do not decode to a usable event, in a folder of their own with the reason."""
    return stores.quarantine(purchase_records(spark, base_dir), f"{run_dir(spark, 'quarantine')}/records")


def repair_quarantined_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantines the topic's unusable records, then gives back those that only hold numbers in the wrong form."""
    store = f"{run_dir(spark, 'repair')}/records"
    stores.quarantine(purchase_records(spark, base_dir), store)
    return stores.repair_quarantine(spark, store)


def compact_landed_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lands the stored batches as small files, a day of batches in each, merges them, and describes the merged table."""
    table, events = LandedTable(spark, f"{run_dir(spark, 'landed')}/table"), purchase_events(spark, base_dir)
    days = events.agg(F.count_distinct(batch_bucket())).first()[0]
    table.land(events.repartition(max(1, days), batch_bucket()))
    table.merge()
    return describe_landed(table)
