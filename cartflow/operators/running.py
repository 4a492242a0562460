"""Running (cumulative) sums without pulling all keys into one task.

A plain ``sum().over(Window.orderBy(k))`` has no partition key, so Spark
moves every row to a single task. Here keys are first cut into buckets of
neighbouring values: each bucket gets its own ordered window, a small table
of per-bucket sums gives every bucket its starting offset, and the two are
joined back. Only the per-bucket table (one row per bucket) is ever ordered
as a whole.

The keyed input (already aggregated: one row per key) feeds both branches,
so it is checkpointed once to the session's checkpoint folder; without that
Spark would recompute it, scanning the source once per branch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# One day of 10-second micro-batches per bucket.
BATCHES_PER_BUCKET = 8640
# About a year of dates per bucket.
DAYS_PER_BUCKET = 366


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised in the shared checkpoint folder, for an aggregate read by several branches."""
    from cartflow.plans.workspace import work_dir

    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def batch_bucket(col: str = "batch_id") -> Column:
    return F.floor(F.col(col) / F.lit(BATCHES_PER_BUCKET))


def date_bucket(col: str = "event_date") -> Column:
    return F.floor(F.unix_date(F.col(col)) / F.lit(DAYS_PER_BUCKET))


def running_sum(
    df: DataFrame, order_col: str, value_col: str, out_col: str, bucket: Column, materialize: bool = True
) -> DataFrame:
    """Adds ``out_col``: the sum of ``value_col`` over all rows with ``order_col`` up to this row's.

    ``df`` must hold at most one row per ``order_col`` value, and ``bucket``
    must be non-decreasing in ``order_col``. Rows with a null ``order_col``
    get no running value and are dropped. Pass ``materialize=False`` when
    ``df`` is cheap to recompute (derived from cached or checkpointed data).
    """
    keyed = df.where(F.col(order_col).isNotNull()).withColumn("_bucket", bucket)
    if materialize:
        keyed = checkpointed(keyed)
    in_bucket = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = keyed.withColumn("_within", F.sum(F.coalesce(F.col(value_col), F.lit(0))).over(in_bucket))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        keyed.groupBy("_bucket")
        .agg(F.sum(F.coalesce(F.col(value_col), F.lit(0))).alias("_bucket_sum"))
        .select("_bucket", F.coalesce(F.sum("_bucket_sum").over(before), F.lit(0)).alias("_offset"))
    )
    return (
        within.join(offsets, "_bucket")
        .withColumn(out_col, F.col("_offset") + F.col("_within"))
        .drop("_bucket", "_within", "_offset")
    )


def greatest_before(df: DataFrame, order_col: str, value_col: str, out_col: str, bucket: Column) -> DataFrame:
    """Adds ``out_col``: the greatest ``value_col`` of all rows with a smaller ``order_col``, null for the first.

    As in ``running_sum``, ``df`` has one row per ``order_col`` and is cut into buckets.
    """
    keyed = checkpointed(df.where(F.col(order_col).isNotNull()).withColumn("_bucket", bucket))
    in_bucket = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = keyed.groupBy("_bucket").agg(F.max(value_col).alias("_most")).select("_bucket", F.max("_most").over(earlier).alias("_before"))
    within = keyed.withColumn("_within", F.max(value_col).over(in_bucket))
    return within.join(before, "_bucket").withColumn(out_col, F.greatest("_within", "_before")).drop("_bucket", "_within", "_before")


def with_previous(df: DataFrame, order_col: str, value: Column, out_col: str, bucket: Column) -> DataFrame:
    """Adds ``out_col``: ``value``, which must not be null, of the row with the next smaller ``order_col``; null for the first.

    As in ``running_sum``, ``df`` has one row per ``order_col`` and is cut into
    buckets. The first row of a bucket gets the last value of the bucket before.
    """
    keyed = checkpointed(df.where(F.col(order_col).isNotNull()).withColumns({"_bucket": bucket, "_value": value}))
    within = keyed.withColumn("_within", F.lag("_value").over(Window.partitionBy("_bucket").orderBy(order_col)))
    last = keyed.groupBy("_bucket").agg(F.max_by("_value", order_col).alias("_last"))
    before = last.select("_bucket", F.lag("_last").over(Window.orderBy("_bucket")).alias("_before"))
    return within.join(before, "_bucket").withColumn(out_col, F.coalesce("_within", "_before")).drop("_bucket", "_value", "_within", "_before")
