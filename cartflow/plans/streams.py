"""Stream jobs run over the stored tables.

The landed-events and records tables are read as file streams from
``base_dir`` and drained with an ``availableNow`` trigger; each job writes to
a fresh folder under the session's checkpoint folder and its result is read
back from there. The same ``start_*`` functions run unchanged on a live
topic or landing folder with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.plans.workspace import run_dir
from cartflow.schema import LANDED_SCHEMA, extend
from cartflow.sources.codec import DAILY_FIELDS, decode_events
from cartflow.sources.tables import PURCHASE_EVENTS, PURCHASE_RECORDS
from cartflow.sources.versions import read_current
from cartflow.streaming import jobs
from cartflow.streaming.sources import read_landed_events, read_record_files, stored_table

_EVENT_TIME = (("event_timestamp", T.TimestampType()), ("event_date", T.DateType()))
_DAY_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("daily_total", T.DoubleType()),
        T.StructField("transaction_count", T.LongType()),
        T.StructField("avg_transaction_amount", T.DoubleType()),
        T.StructField("max_transaction_amount", T.DoubleType()),
        T.StructField("min_transaction_amount", T.DoubleType()),
    ]
)


def _landed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_landed_events(spark, stored_table(base_dir, PURCHASE_EVENTS))


def stream_folders(spark: SparkSession, job: str) -> tuple[str, str]:
    """A new output folder and checkpoint folder for one run of a stream job."""
    root = run_dir(spark, job)
    return f"{root}/out", f"{root}/checkpoint"


def daily_stats_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-day statistics kept on the landed-events stream; each date's latest emitted row."""
    out, chk = stream_folders(spark, "daily_stats_stream")
    jobs.run_to_end(jobs.start_daily_stats(_landed(spark, base_dir), out, chk))
    return jobs.read_latest_emitted(spark, out, ["event_date"], _DAY_SCHEMA)


def daily_stats_from_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-day statistics kept on the topic stream, straight from the decoded messages."""
    out, chk = stream_folders(spark, "daily_stats_from_topic")
    records = read_record_files(spark, stored_table(base_dir, PURCHASE_RECORDS))
    jobs.run_to_end(jobs.start_daily_stats(decode_events(records, fields=DAILY_FIELDS), out, chk))
    return jobs.read_latest_emitted(spark, out, ["event_date"], _DAY_SCHEMA)


def running_total_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """One grand total of all amounts and the row count, kept on the stream."""
    out, chk = stream_folders(spark, "running_total_stream")
    jobs.run_to_end(jobs.start_running_total(_landed(spark, base_dir), out, chk))
    schema = T.StructType([T.StructField("total_amount_sum", T.DoubleType()), T.StructField("event_count", T.LongType())])
    return jobs.read_latest_emitted(spark, out, [], schema).select(
        F.coalesce("total_amount_sum", F.lit(0.0)).alias("total_amount_sum"), F.coalesce("event_count", F.lit(0)).alias("event_count")
    )


def window_totals_stream_complete(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-minute window totals kept in complete mode; late rows still count."""
    out, chk = stream_folders(spark, "window_totals_stream_complete")
    jobs.run_to_end(jobs.start_window_totals_complete(_landed(spark, base_dir), out, chk))
    return read_current(spark, f"{out}/current")


def top_categories_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The category ranking by total, rewritten in full each micro-batch."""
    out, chk = stream_folders(spark, "top_categories_stream")
    jobs.run_to_end(jobs.start_top_categories(_landed(spark, base_dir), out, chk, k=20))
    return read_current(spark, f"{out}/current")


def category_breakdown_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category totals per landed batch, written under each batch id by the stream."""
    out, chk = stream_folders(spark, "category_breakdown_stream")
    jobs.run_to_end(jobs.start_category_breakdown(_landed(spark, base_dir), out, chk))
    return jobs.read_category_breakdown(spark, out)


def drop_duplicates_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed-events stream with repeated ids removed while the lateness allowance remembers them."""
    out, chk = stream_folders(spark, "drop_duplicates_stream")
    jobs.run_to_end(jobs.start_drop_duplicates(_landed(spark, base_dir), out, chk))
    return spark.read.schema(extend(LANDED_SCHEMA, *_EVENT_TIME)).parquet(f"{out}/events")


def window_totals_watermarked(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-minute window totals emitted once the 10-minute watermark closes each window."""
    out, chk = stream_folders(spark, "window_totals_watermarked")
    jobs.run_to_end(jobs.start_window_totals_watermarked(_landed(spark, base_dir), out, chk))
    schema = "window_start timestamp, window_end timestamp, window_total double, window_count bigint"
    return jobs.read_or_empty(spark, f"{out}/windows", schema)


def purchase_consumer_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The topic consumed in 10-second arrival steps: per step and event date, total, count and running total."""
    out, chk = stream_folders(spark, "purchase_consumer_report")
    records = read_record_files(spark, stored_table(base_dir, PURCHASE_RECORDS))
    jobs.run_to_end(jobs.start_consumer_report(records, out, chk, trigger=jobs.AVAILABLE_NOW))
    return jobs.read_consumer_report(spark, out)


def customer_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers' visits: purchases less than half an hour apart, with their number and spend."""
    out, chk = stream_folders(spark, "customer_sessions")
    jobs.run_to_end(jobs.start_purchases(_landed(spark, base_dir), out, chk, trigger=jobs.AVAILABLE_NOW))
    return jobs.read_sessions(spark, out)


def customer_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct customers by day and trailing week, and typical and large amounts, from summaries kept on the stream."""
    out, chk = stream_folders(spark, "customer_reach")
    jobs.run_to_end(jobs.start_reach(_landed(spark, base_dir), out, chk, trigger=jobs.AVAILABLE_NOW))
    return jobs.read_reach(spark, out)


def lapsed_customer_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts for regular customers who stay away longer than ever before, with the day of their return."""
    out, chk = stream_folders(spark, "lapsed_customer_alerts")
    jobs.run_to_end(jobs.start_purchase_days(_landed(spark, base_dir), out, chk, trigger=jobs.AVAILABLE_NOW))
    return jobs.read_lapsed_customers(spark, out)
