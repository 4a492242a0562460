"""Visits: purchases of one customer that follow one another closely."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.functions.money import amount, money_double
from cartflow.functions.time import utc_date
from cartflow.operators.aggregates import ensure_event_time
from cartflow.schema import EVENT_FIELDS

GAP_SECONDS = 1800


def purchases(events: DataFrame) -> DataFrame:
    """What visits are made of: customer, time and amount of each purchase, and a digest that repeated deliveries share.

    Purchases without a customer or a readable time are left out.
    """
    timed = ensure_event_time(events).where("event_timestamp is not null and customer_id != ''")
    # JSON tells null from text and one field from the next, and writes every NaN alike.
    same = F.sha2(F.to_json(F.struct(*EVENT_FIELDS), {"ignoreNullFields": "false"}), 256)
    return timed.select("customer_id", F.col("event_timestamp").alias("at"), amount().alias("amount"), same.alias("purchase"))


def _joined(visits: DataFrame, keys: list[str], gap: Column) -> DataFrame:
    """Visits (or parts of them) of the same ``keys`` with less than ``gap`` microseconds between them, as one."""
    by = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    until = F.max("ended_at").over(by.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(until.isNull() | (F.unix_micros("started_at") - F.unix_micros(until) >= gap), 1).otherwise(0)
    numbered = visits.withColumn("_starts", starts).withColumn("_visit", F.sum("_starts").over(by))
    return numbered.groupBy(*keys, "_visit").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("purchase_count").alias("purchase_count"),
        F.sum("total").alias("total"),
    )


def customer_sessions(bought: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """The visits in ``purchases``: a purchase less than the gap after the customer's previous one belongs to the same visit.

    Purchases are joined to visits day by day first, so that a customer with a
    large share of all purchases is many small groups. Only a day's first and
    last visit can go on in another day; these are joined in a second step.
    The gap may not be longer than a day.
    """
    if not 0 < gap_seconds <= 86_400:
        raise ValueError("the gap must be between a second and a day")
    gap = F.lit(gap_seconds * 1_000_000)
    once = bought.groupBy("customer_id", "at", "purchase").agg(F.first("amount").alias("total"))
    each = once.select("customer_id", utc_date("at").alias("_day"), F.col("at").alias("started_at"), F.col("at").alias("ended_at"), F.lit(1).alias("purchase_count"), "total")
    daily = _joined(each, ["customer_id", "_day"], gap)
    last = F.max("_visit").over(Window.partitionBy("customer_id", "_day"))
    daily = daily.withColumn("_open", (F.col("_visit") == 1) | (F.col("_visit") == last)).drop("_visit", "_day")
    visits = daily.where("not _open").drop("_open").unionByName(_joined(daily.where("_open").drop("_open"), ["customer_id"], gap).drop("_visit"))
    return visits.select("customer_id", "started_at", "ended_at", "purchase_count", money_double("total").alias("total_spent"))
