"""Queries over the landed ``purchase_events`` table (and ``price_bands``).

Each takes ``(spark, base_dir)``. All rows count, repeats included, unless a
job says otherwise; amounts are ``total_amount`` rounded half up to cents
with null, NaN and infinite amounts ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartflow.operators import aggregates as agg
from cartflow.operators import customers, insights, quality, ranking, report
from cartflow.operators.enrich import with_event_time as _with_event_time
from cartflow.operators.enrich import with_processing_time as _with_processing_time
from cartflow.operators.enrich import with_total_amount as _with_total_amount
from cartflow.sources.tables import price_bands, purchase_events

# The instant stamped on repeatable reports.
REPORT_AS_OF = "2026-04-01T00:00:00Z"
# Reporting zone of the published sample run.
SAMPLE_RUN_ZONE = "+07:00"
TOP_K = 20
PREVIEW_ROWS = 10


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return purchase_events(spark, base_dir)


def daily_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-day statistics per event date, stamped with the time of computation."""
    return agg.daily_stats(_events(spark, base_dir))


def daily_stats_in_zone(spark: SparkSession, base_dir: str, zone: str = SAMPLE_RUN_ZONE) -> DataFrame:
    """Whole-day statistics with days cut in a reporting zone."""
    return agg.daily_stats_in_zone(_events(spark, base_dir), zone)


def batch_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per micro-batch: total amount and rows."""
    return agg.batch_totals(_events(spark, base_dir))


def daily_summary_per_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch and event date: the batch's total and count, and the running total over batches."""
    return agg.daily_summary(_events(spark, base_dir), as_of=REPORT_AS_OF)


def category_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total and purchase count per product category."""
    return agg.category_breakdown(_events(spark, base_dir))


def category_breakdown_per_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total and purchase count per product category within each micro-batch."""
    return agg.category_breakdown(_events(spark, base_dir), by=("batch_id",))


def category_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each category's percentage of the total amount."""
    return agg.category_share(_events(spark, base_dir))


def category_share_per_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each category's percentage of its micro-batch's total."""
    return agg.category_share(_events(spark, base_dir), by=("batch_id",))


def average_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total over rows, rounded to cents, over all events."""
    return agg.average_purchase(_events(spark, base_dir))


def average_purchase_per_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total over rows, rounded to cents, within each micro-batch."""
    return agg.average_purchase(_events(spark, base_dir), by=("batch_id",))


def purchase_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories seen and the share of discounted purchases over all events."""
    return agg.purchase_profile(_events(spark, base_dir))


def purchase_profile_per_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories seen and the share of discounted purchases within each micro-batch."""
    return agg.purchase_profile(_events(spark, base_dir), by=("batch_id",))


def daily_category_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total and count per event date and category."""
    return agg.daily_category_totals(_events(spark, base_dir))


def top_categories(spark: SparkSession, base_dir: str, k: int = TOP_K) -> DataFrame:
    """The k categories with the largest totals."""
    return ranking.top_categories(_events(spark, base_dir), k)


def top_categories_per_batch(spark: SparkSession, base_dir: str, k: int = TOP_K) -> DataFrame:
    """The k categories with the largest totals within each micro-batch."""
    return ranking.top_categories(_events(spark, base_dir), k, by=("batch_id",))


def window_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total and count per one-minute event-time window over the whole table."""
    return agg.window_totals(_events(spark, base_dir), "1 minute")


def running_total_by_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative total over micro-batches in batch order."""
    return agg.running_total_by_batch(_events(spark, base_dir))


def running_total_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative total by event date."""
    return agg.running_total_by_date(_events(spark, base_dir))


def running_total_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each batch's running total as dollar text."""
    return report.running_total_text(_events(spark, base_dir))


def late_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event date: rows arriving past the 10-minute allowance, rows ahead of arrival, worst delay."""
    return agg.late_event_counts(_events(spark, base_dir), allowance_seconds=600)


def with_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every event with its parsed instant and UTC date."""
    return _with_event_time(_events(spark, base_dir))


def with_total_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every event with the total its price, quantity and discount imply."""
    return _with_total_amount(_events(spark, base_dir))


def with_processing_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every event stamped with the report instant."""
    return _with_processing_time(_events(spark, base_dir), REPORT_AS_OF)


def purchase_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Id, customer, category, amount and event time to the second, per event."""
    return report.purchase_details(_events(spark, base_dir))


def format_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-batch daily summary laid out for display."""
    return report.format_daily_summary(agg.daily_summary(_events(spark, base_dir), as_of=REPORT_AS_OF))


def preview_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first ten detail rows of each micro-batch in a fixed order."""
    return report.preview_details(_events(spark, base_dir), PREVIEW_ROWS)


def violation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows breaking each rule, and rows breaking none."""
    return quality.violation_summary(quality.validate(_events(spark, base_dir)))


def check_required(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events missing a required field."""
    return quality.check_required(_events(spark, base_dir))


def check_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events whose total disagrees with price, quantity and discount by more than a cent."""
    return quality.check_amounts(_events(spark, base_dir))


def check_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events with values outside their allowed ranges."""
    return quality.check_ranges(_events(spark, base_dir))


def check_price_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events priced outside their category's band."""
    return quality.check_price_bands(_events(spark, base_dir), price_bands(spark, base_dir))


def check_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events whose timestamp text is not a valid ISO-8601 date-time."""
    return quality.check_timestamps(_events(spark, base_dir))


def duplicate_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event ids seen more than once."""
    return quality.duplicate_events(_events(spark, base_dir))


def drop_duplicate_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per event id: the earliest arrival, then the lowest batch."""
    return quality.drop_duplicate_events(_events(spark, base_dir))


def clean_daily_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily statistics over trustworthy events, each id once."""
    return quality.clean_daily_stats(_events(spark, base_dir))


def top_customers(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per event date, the k customers who spent most."""
    return ranking.top_customers(_events(spark, base_dir), k)


def channel_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals, counts and average amounts per order source and payment method."""
    return agg.channel_breakdown(_events(spark, base_dir))


def device_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals, counts, average amounts and shares per device type and customer segment."""
    return agg.device_breakdown(_events(spark, base_dir))


def hourly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales per UTC hour of day: the daily buying curve."""
    return agg.hourly_sales(_events(spark, base_dir))


def hourly_sales_in_zone(spark: SparkSession, base_dir: str, zone: str = SAMPLE_RUN_ZONE) -> DataFrame:
    """The daily buying curve with hours cut in a reporting zone."""
    return customers.hourly_sales_in_zone(_events(spark, base_dir), zone)


def customer_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last purchase, spend and favourite category of every customer."""
    return customers.customer_history(_events(spark, base_dir))


def customer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of each day's new customers came back in the following weeks."""
    return customers.customer_retention(_events(spark, base_dir))


def daily_total_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each day's total grew as late purchases arrived."""
    return customers.daily_total_revisions(_events(spark, base_dir))


def batch_insights(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each micro-batch compares with the one before: volume, leading category, and categories never seen before."""
    return insights.batch_insights(_events(spark, base_dir))


def sales_subtotals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales by date, category and order source with every subtotal and the grand total."""
    return agg.sales_subtotals(_events(spark, base_dir))
