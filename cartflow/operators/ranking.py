"""Ordering, top-k and repeatable previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.operators.aggregates import category_breakdown


def top_k(df: DataFrame, k: int, order: Sequence[Column], by: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each ``by`` group in ``order``, numbered from 1 in ``rank_col``.

    ``row_number() <= k`` lets Spark insert a per-task group limit before the
    shuffle, so a group that is very large still sends at most ``k`` rows per
    task across the network.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_categories(events: DataFrame, k: int = 20, by: Sequence[str] = ()) -> DataFrame:
    """Categories by total amount, largest first, null totals last, ties by category text."""
    breakdown = category_breakdown(events, by)
    order = [F.col("category_total").desc_nulls_last(), F.col("product_category").asc_nulls_last()]
    ranked = top_k(breakdown, k, order, by)
    return ranked.select(*by, "rank", "product_category", "category_total", "transaction_count")


def preview(df: DataFrame, order: Sequence[Column], n: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """A repeatable bounded preview: the first ``n`` rows of each group in a full sort order."""
    return top_k(df, n, order, by)


def top_customers(events: DataFrame, k: int = 10) -> DataFrame:
    """Per event date, the ``k`` customers with the largest spend, largest first, ties by customer id.

    Spend is aggregated per (date, customer) with a partial aggregation on
    every task, so a customer making a large share of all purchases is
    reduced to one row per task before the shuffle; the ranking then sees
    one row per customer and date, and keeps ``k`` per task per date.
    """
    from cartflow.functions.money import amount, money_double
    from cartflow.operators.aggregates import ensure_event_time

    ev = ensure_event_time(events).where(F.col("event_date").isNotNull() & F.col("customer_id").isNotNull())
    spend = ev.groupBy("event_date", "customer_id").agg(
        F.coalesce(F.sum(amount()), F.lit(0)).alias("_total"), F.count(F.lit(1)).alias("purchase_count")
    )
    order = [F.col("_total").desc(), F.col("customer_id").asc()]
    ranked = top_k(spend, k, order, by=("event_date",))
    return ranked.select("event_date", "rank", "customer_id", money_double("_total").alias("customer_total"), "purchase_count")
