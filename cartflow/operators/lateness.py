"""Purchases that arrive after their minute has been reported.

Whether a row is late depends on the data alone: some earlier batch had
already seen an event time ten minutes past the end of the row's window. So
the answer is the same however a run cuts or orders its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.functions.money import amount, money_double
from cartflow.operators.aggregates import ensure_event_time
from cartflow.operators.running import batch_bucket, greatest_before

ALLOWANCE_SECONDS = 600


def with_lateness_flag(events: DataFrame, allowance_seconds: int = ALLOWANCE_SECONDS) -> DataFrame:
    """Rows with a readable event time, with their one-minute ``window`` and whether they are ``late`` for it."""
    timed = ensure_event_time(events).where(F.col("event_timestamp").isNotNull())
    batches = timed.groupBy("batch_id").agg(F.max("event_timestamp").alias("latest"))
    seen = greatest_before(batches, "batch_id", "latest", "seen", batch_bucket()).select("batch_id", "seen")
    rows = timed.withColumn("window", F.window("event_timestamp", "1 minute")).join(seen, "batch_id", "left")
    closed = F.unix_micros("seen") >= F.unix_micros("window.end") + allowance_seconds * 1_000_000
    return rows.withColumn("late", F.coalesce(closed, F.lit(False))).drop("seen")


def window_totals_by_lateness(flagged: DataFrame) -> DataFrame:
    """Per one-minute window, total and purchase count of the rows in time and of the late ones."""
    late = F.col("late")
    total = lambda which: F.coalesce(F.sum(F.when(which, amount())), F.lit(0))
    count = lambda which: F.count(F.when(which, F.col("event_id")))
    found = flagged.groupBy("window").agg(total(~late).alias("on_time"), count(~late).alias("on_time_count"), total(late).alias("late"), count(late).alias("late_count"))
    return found.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        money_double("on_time").alias("on_time_total"),
        "on_time_count",
        money_double("late").alias("late_total"),
        "late_count",
    )
