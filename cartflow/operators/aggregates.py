"""Aggregations over purchase events.

All are keyed ``groupBy().agg()`` plans that Spark runs as a partial
(map-side) aggregation, one shuffle on the keys, and a final merge, so a hot
key costs one partial row per task, not one row per event. Amounts are summed
as exact cents and turned into doubles only in the output. The ``by``
argument adds grouping keys: ``by=("batch_id",)`` gives per-micro-batch
figures from a table that holds many landed batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.functions.money import MONEY, amount, half_up_ratio, money_double
from cartflow.functions.time import zone_date
from cartflow.operators.enrich import with_event_time, with_processing_time
from cartflow.operators.running import batch_bucket, checkpointed, date_bucket, running_sum


def ensure_event_time(events: DataFrame) -> DataFrame:
    """Adds event time and date unless they are already there."""
    return events if "event_date" in events.columns else with_event_time(events)


def day_aggregates() -> list[Column]:
    """Aggregates behind the whole-day statistics: exact total, amounts summed, ids, largest, smallest."""
    amt = amount()
    return [
        F.sum(amt).alias("_total"),
        F.count(amt).alias("_amounts"),
        F.count("event_id").alias("transaction_count"),
        F.max(amt).alias("_max"),
        F.min(amt).alias("_min"),
    ]


def day_columns() -> list[Column]:
    """The whole-day statistics columns from ``day_aggregates``."""
    total = money_double("_total")
    return [
        total.alias("daily_total"),
        F.col("transaction_count"),
        F.try_divide(total, F.col("_amounts")).alias("avg_transaction_amount"),
        money_double("_max").alias("max_transaction_amount"),
        money_double("_min").alias("min_transaction_amount"),
    ]


def daily_figures(events: DataFrame, date_col: Column | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Per date: total, count of ids, average over the amounts summed, largest and smallest.

    Null, NaN and infinite amounts are ignored; rows with no date form the
    null-date group. ``date_col`` replaces the UTC event date.
    """
    ev = ensure_event_time(events)
    if date_col is not None:
        ev = ev.withColumn("event_date", date_col)
    agg = ev.groupBy(*by, "event_date").agg(*day_aggregates())
    return agg.select(*by, "event_date", *day_columns())


def daily_stats(events: DataFrame, as_of=None) -> DataFrame:
    """Whole-day statistics per event date, stamped with the time of computation."""
    figures = daily_figures(events)
    stamped = with_processing_time(figures, as_of)
    return stamped.select(F.col("processed_at").alias("timestamp"), *[c for c in figures.columns])


def daily_stats_in_zone(events: DataFrame, zone: str) -> DataFrame:
    """Whole-day statistics with days cut in ``zone`` rather than UTC."""
    ev = ensure_event_time(events)
    return daily_figures(ev, date_col=zone_date("event_timestamp", zone))


def batch_totals(events: DataFrame, by: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Per batch: the sum of amounts (0 when none) and the number of rows."""
    agg = events.groupBy(*by).agg(F.sum(amount()).alias("_total"), F.count(F.lit(1)).alias("row_count"))
    return agg.select(
        *by, money_double(F.coalesce("_total", F.lit(0))).alias("batch_total"), "row_count"
    )


def category_totals(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per category (exact text, null its own group): exact cents total and ids counted."""
    return events.groupBy(*by, "product_category").agg(
        F.sum(amount()).alias("_total"), F.count("event_id").alias("transaction_count")
    )


def category_breakdown(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Total amount and purchase count per product category."""
    return category_totals(events, by).select(
        *by, "product_category", money_double("_total").alias("category_total"), "transaction_count"
    )


def category_share(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Category totals with each category's percentage of its group's total, to one decimal."""
    totals = category_totals(events, by)
    whole = F.sum("_total").over(Window.partitionBy(*by))
    return totals.select(
        *by,
        "product_category",
        money_double("_total").alias("category_total"),
        "transaction_count",
        half_up_ratio(F.col("_total") * 100, whole, 1).cast("double").alias("share_pct"),
    )


def daily_category_totals(events: DataFrame) -> DataFrame:
    """Total and count per (event date, category): the grid behind the daily and category reports."""
    ev = ensure_event_time(events)
    return category_breakdown(ev, by=("event_date",))


def average_purchase(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Total, row count, and total / rows rounded half up to cents."""
    agg = events.groupBy(*by).agg(F.sum(amount()).alias("_total"), F.count(F.lit(1)).alias("event_count"))
    total = F.coalesce(F.col("_total"), F.lit(0).cast(MONEY))
    return agg.select(
        *by,
        money_double(total).alias("total_amount_sum"),
        "event_count",
        half_up_ratio(total, F.col("event_count").cast("decimal(20,0)"), 2).cast("double").alias("average_amount"),
    )


def purchase_profile(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Categories seen, rows, discounted rows and the discounted share."""
    d = F.col("discount_percentage")
    agg = events.groupBy(*by).agg(
        F.count_distinct("product_category").alias("category_count"),
        F.count(F.lit(1)).alias("event_count"),
        F.count_if((d > 0) & ~F.isnan(d)).alias("discounted_count"),
    )
    return agg.select(
        *by,
        "category_count",
        "event_count",
        "discounted_count",
        F.try_divide(F.col("discounted_count").cast("double"), F.col("event_count")).alias("discounted_share"),
    )


def window_totals(events: DataFrame, size: str = "1 minute", as_of=None) -> DataFrame:
    """Total and count per event-time window of ``size``, aligned to UTC; empty windows give no row."""
    ev = ensure_event_time(events).where(F.col("event_timestamp").isNotNull())
    agg = ev.groupBy(F.window("event_timestamp", size).alias("w")).agg(
        F.sum(amount()).alias("_total"), F.count("event_id").alias("window_count")
    )
    out = agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        money_double("_total").alias("window_total"),
        "window_count",
    )
    stamped = with_processing_time(out, as_of)
    return stamped.select(F.col("processed_at").alias("timestamp"), *out.columns)


def late_event_counts(events: DataFrame, allowance_seconds: int = 600) -> DataFrame:
    """Per event date: rows, rows that arrived after the lateness allowance, rows stamped ahead of arrival, worst delay."""
    ev = ensure_event_time(events).where(F.col("event_timestamp").isNotNull())
    delay_us = F.unix_micros("arrived_at") - F.unix_micros("event_timestamp")
    return ev.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(delay_us > allowance_seconds * 1_000_000).alias("late_count"),
        F.count_if(delay_us < 0).alias("ahead_count"),
        (F.max(delay_us) / F.lit(1_000_000.0)).alias("max_delay_seconds"),
    )


def running_total_by_batch(events: DataFrame) -> DataFrame:
    """Per batch: its total and the cumulative total over batches in batch order."""
    per_batch = events.groupBy("batch_id").agg(F.coalesce(F.sum(amount()), F.lit(0)).alias("_total"))
    run = running_sum(per_batch, "batch_id", "_total", "_running", batch_bucket())
    return run.select(
        "batch_id", money_double("_total").alias("batch_total"), money_double("_running").alias("running_total")
    )


def running_total_by_date(events: DataFrame) -> DataFrame:
    """Per non-null event date: its total, its id count and the cumulative total day after day."""
    ev = ensure_event_time(events).where(F.col("event_date").isNotNull())
    per_day = ev.groupBy("event_date").agg(
        F.coalesce(F.sum(amount()), F.lit(0)).alias("_total"), F.count("event_id").alias("transaction_count")
    )
    run = running_sum(per_day, "event_date", "_total", "_running", date_bucket())
    return run.select(
        "event_date",
        money_double("_total").alias("daily_total"),
        "transaction_count",
        money_double("_running").alias("running_total"),
    )


def batch_cells(events: DataFrame) -> DataFrame:
    """Per (batch, event date): the sum of amounts and the ids counted. Cells of one batch from several reads add up."""
    ev = ensure_event_time(events)
    return ev.groupBy("batch_id", "event_date").agg(F.sum(amount()).alias("total"), F.count("event_id").alias("transaction_count"))


def summarise_cells(cells: DataFrame, as_of=None) -> DataFrame:
    """The daily summary of ``cells``, one for each (batch, event date)."""
    cells = checkpointed(cells)
    per_batch = cells.groupBy("batch_id").agg(F.coalesce(F.sum("total"), F.lit(0)).alias("_batch_total"))
    run = running_sum(per_batch, "batch_id", "_batch_total", "_running", batch_bucket(), materialize=False).select("batch_id", "_running")
    out = cells.join(run, "batch_id").select(
        "batch_id",
        "event_date",
        money_double("total").alias("daily_total"),
        "transaction_count",
        money_double("_running").alias("running_total"),
    )
    return with_processing_time(out, as_of)


def daily_summary(events: DataFrame, as_of=None) -> DataFrame:
    """Per (batch, event date): the batch's share of the day, and the running total over batches.

    ``running_total`` counts every amount of every batch up to and including
    the row's batch, all dates, so it is equal on all rows of a batch.
    """
    return summarise_cells(batch_cells(events), as_of)


def dimension_breakdown(events: DataFrame, dims: Sequence[str], total_name: str) -> DataFrame:
    """Total, purchase count, average amount and share of the grand total per combination of ``dims``.

    Nulls form their own groups. The share is 100 x group total / the sum of
    all groups, exact on cents, half up to one decimal.
    """
    agg = events.groupBy(*dims).agg(
        F.sum(amount()).alias("_total"), F.count(amount()).alias("_amounts"), F.count("event_id").alias("transaction_count")
    )
    whole = F.sum("_total").over(Window.partitionBy())
    return agg.select(
        *dims,
        money_double("_total").alias(total_name),
        "transaction_count",
        half_up_ratio(F.col("_total"), F.col("_amounts").cast("decimal(20,0)"), 2).cast("double").alias("average_amount"),
        half_up_ratio(F.col("_total") * 100, whole, 1).cast("double").alias("share_pct"),
    )


def channel_breakdown(events: DataFrame) -> DataFrame:
    """Total, purchase count and average amount per (order source, payment method); nulls form their own groups."""
    return dimension_breakdown(events, ("order_source", "payment_method"), "channel_total").drop("share_pct")


def device_breakdown(events: DataFrame) -> DataFrame:
    """Total, purchase count, average amount and share of all sales per (device type, customer segment)."""
    return dimension_breakdown(events, ("device_type", "customer_segment"), "device_total")


def hourly_sales(events: DataFrame) -> DataFrame:
    """Total, purchase count, average amount and share of sales per UTC hour of day (0-23) of event time."""
    from cartflow.functions.time import utc_wall_clock

    ev = ensure_event_time(events).where(F.col("event_timestamp").isNotNull())
    ev = ev.withColumn("event_hour", F.hour(utc_wall_clock("event_timestamp")))
    return dimension_breakdown(ev, ("event_hour",), "hour_total")


def sales_subtotals(events: DataFrame) -> DataFrame:
    """Total and purchase count by event date, category and order source, with all subtotals and the grand total.

    ``level`` names the columns that a row is grouped by, ``all`` for the grand
    total; it tells a null group from a subtotal. Events are reduced to one row
    for each combination first, so that only those are copied for each level.
    """
    dims = ("event_date", "product_category", "order_source")
    cells = ensure_event_time(events).groupBy(*dims).agg(F.sum(amount()).alias("total"), F.count("event_id").alias("transaction_count"))
    named = F.array_compact(F.array(*[F.when(F.grouping(d) == 0, F.lit(d)) for d in dims]))
    summed = cells.cube(*dims).agg(F.sum("total").alias("total"), F.sum("transaction_count").alias("transaction_count"), named.alias("dims"))
    level = F.when(F.size("dims") == 0, "all").otherwise(F.array_join("dims", ","))
    return summed.select(level.alias("level"), *dims, money_double("total").alias("total"), "transaction_count")
