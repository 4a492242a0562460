"""What customers do over time, and how daily figures settle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.functions.money import amount, half_up_ratio, money_double
from cartflow.functions.time import utc_date, utc_wall_clock
from cartflow.operators.aggregates import ensure_event_time
from cartflow.operators.quality import trusted_events


def customer_history(events: DataFrame) -> DataFrame:
    """One row per customer over trusted purchases, each counted once: first and last purchase, spend, favourite category.

    Categories are counted first, so a customer with a third of all purchases
    reaches the final step as one row for each category and day.
    """
    rows = ensure_event_time(trusted_events(events, "customer_id", "product_category")).where("customer_id != ''")
    days = rows.groupBy("customer_id", "product_category", "event_date").agg(
        F.min("event_timestamp").alias("first"), F.max("event_timestamp").alias("last"), F.count("*").alias("n"), F.sum(amount()).alias("spent")
    )
    categories = days.groupBy("customer_id", "product_category").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"), F.sum("spent").alias("spent"), F.collect_set("event_date").alias("dates")
    )
    # Most purchases, then most money, then the first name by code point.
    best = Window.partitionBy("customer_id").orderBy(F.desc("n"), F.desc("spent"), "product_category")
    ranked = categories.withColumn("place", F.row_number().over(best))
    return ranked.groupBy("customer_id").agg(
        F.min("first").alias("first_purchase_at"),
        F.max("last").alias("last_purchase_at"),
        F.size(F.array_distinct(F.flatten(F.collect_list("dates")))).cast("long").alias("active_days"),
        F.sum("n").alias("purchase_count"),
        money_double(F.sum("spent")).alias("total_spent"),
        (money_double(F.sum("spent")) / F.sum("n")).alias("avg_purchase"),
        F.max(F.when(F.col("place") == 1, F.col("product_category"))).alias("favourite_category"),
    )


def customer_retention(events: DataFrame) -> DataFrame:
    """Of the customers who first bought on a day, how many bought again in each following week."""
    active = ensure_event_time(events).where("event_date is not null and customer_id != ''").select("customer_id", "event_date").distinct()
    dated = active.withColumn("cohort_date", F.min("event_date").over(Window.partitionBy("customer_id")))
    weeks = dated.withColumn("weeks_after", F.expr("datediff(event_date, cohort_date) div 7").cast("int"))
    counted = weeks.select("customer_id", "cohort_date", "weeks_after").distinct().groupBy("cohort_date", "weeks_after").agg(F.count("*").alias("active_customers"))
    # Every customer is active in week 0, so that count is the cohort's size.
    size = counted.where("weeks_after = 0").select("cohort_date", F.col("active_customers").alias("cohort_size"))
    return counted.join(size, "cohort_date").select("*", (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


def daily_total_revisions(events: DataFrame) -> DataFrame:
    """How each day's total grew with every arrival date, and how complete it was by then."""
    rows = ensure_event_time(events).where("event_date is not null").withColumn("arrival_date", utc_date("arrived_at"))
    cells = rows.groupBy("event_date", "arrival_date").agg(F.count("*").alias("row_count"), F.coalesce(F.sum(amount()), F.lit(0)).alias("added"))
    day = Window.partitionBy("event_date")
    so_far = F.sum("added").over(day.orderBy("arrival_date"))
    whole = F.sum("added").over(day)
    return cells.select(
        "event_date",
        "arrival_date",
        "row_count",
        money_double("added").alias("added_total"),
        money_double(so_far).alias("total_so_far"),
        F.when(whole != 0, money_double(so_far) / money_double(whole)).alias("complete_share"),
    )


def hourly_sales_in_zone(events: DataFrame, zone: str) -> DataFrame:
    """Total, purchase count, average amount and share of sales per hour of day as clocks in ``zone`` show it; unreadable times form a group."""
    timed = ensure_event_time(events)
    hour = F.hour(F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock("event_timestamp")))
    found = timed.groupBy(hour.alias("event_hour")).agg(F.sum(amount()).alias("total"), F.count(amount()).alias("amounts"), F.count("event_id").alias("transaction_count"))
    whole = F.sum("total").over(Window.partitionBy())
    return found.select(
        "event_hour",
        money_double("total").alias("hourly_total"),
        "transaction_count",
        F.when(F.col("amounts") > 0, money_double("total") / F.col("amounts")).alias("avg_transaction_amount"),
        half_up_ratio(F.col("total") * 100, whole, 1).cast("double").alias("share_pct"),
    )


def purchase_days(events: DataFrame) -> DataFrame:
    """The dates on which each customer bought, once each; those without a customer under null, as they tell how far time has come."""
    dated = ensure_event_time(events).where("event_date is not null")
    return dated.select(F.nullif("customer_id", F.lit("")).alias("customer_id"), "event_date").distinct()


def lapsed_customers(days: DataFrame) -> DataFrame:
    """Regular customers who stayed away longer than ever before, and when they came back.

    ``days`` comes from ``purchase_days``; repeats and order do not matter. From
    the third purchase day on, an alert is due one day after the customer's
    longest gap so far has passed again without a purchase. Time is the latest
    date of all purchases, so alerts are raised although the customer is silent.
    A customer has one row for each day at most, however often they buy.
    """
    today = days.agg(F.max("event_date")).first()[0]
    by_day = Window.partitionBy("customer_id").orderBy("event_date")
    known = days.where("customer_id is not null").distinct()
    gaps = known.select("*", F.row_number().over(by_day).alias("n"), F.date_diff("event_date", F.lag("event_date").over(by_day)).alias("gap"), F.lead("event_date").over(by_day).alias("returned_date"))
    longest = gaps.withColumn("longest_gap_days", F.max("gap").over(by_day)).withColumn("alert_date", F.date_add("event_date", F.col("longest_gap_days") + 1))
    due = (F.col("n") > 2) & (F.col("alert_date") <= F.lit(today)) & (F.col("returned_date").isNull() | (F.col("returned_date") >= F.col("alert_date")))
    return longest.where(due).select("customer_id", F.col("event_date").alias("last_purchase_date"), "longest_gap_days", "alert_date", "returned_date")
