"""How many different customers bought, and for how much, from summaries that can be merged.

A summary holds two sketches: one counts distinct customers to about one
percent, one gives quantiles of amounts to half a percent of their rank. Both
stay small however many purchases they stand for, and those of two batches or
days merge into that of both, so no purchase is ever read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.functions.money import amount, money_double
from cartflow.operators.aggregates import ensure_event_time

# Size parameters of the sketches: the logarithm of the counter's buckets, and the values kept on each level of quantiles.
CUSTOMER_BITS = 14
AMOUNT_VALUES = 800
SUMMARY = "batch_id bigint, event_date date, customers binary, amounts binary"


def reach_summaries(events: DataFrame) -> DataFrame:
    """A summary for each batch and event date; purchases without a date are left out, and empty customer ids do not count."""
    dated = ensure_event_time(events).where("event_date is not null")
    return dated.groupBy("batch_id", "event_date").agg(
        F.hll_sketch_agg(F.nullif("customer_id", F.lit("")), CUSTOMER_BITS).alias("customers"),
        F.kll_sketch_agg_double(money_double(amount()), AMOUNT_VALUES).alias("amounts"),
    )


def customer_reach(summaries: DataFrame) -> DataFrame:
    """Per date: customers of the day and of the seven days that it ends, and the median and 95th percentile of amounts."""
    days = summaries.groupBy("event_date").agg(F.hll_union_agg("customers").alias("customers"), F.kll_merge_agg_double("amounts").alias("amounts"))
    reached = days.select("customers", F.explode(F.sequence("event_date", F.date_add("event_date", 6))).alias("event_date"))
    weeks = reached.groupBy("event_date").agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers_7_days"))
    quantile = lambda q: F.when(F.kll_sketch_get_n_double("amounts") > 0, F.kll_sketch_get_quantile_double("amounts", F.lit(q)))
    found = days.select("event_date", F.hll_sketch_estimate("customers").alias("customers"), quantile(0.5).alias("median_amount"), quantile(0.95).alias("p95_amount"))
    return found.join(weeks, "event_date").select("event_date", "customers", "customers_7_days", "median_amount", "p95_amount")
