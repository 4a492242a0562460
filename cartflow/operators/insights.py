"""What changed from one micro-batch to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.functions.money import amount, half_up_ratio, money_double
from cartflow.operators.running import batch_bucket, checkpointed, running_sum, with_previous


def batch_insights(events: DataFrame) -> DataFrame:
    """Per batch: total, rows and their change, running total, leading category with its share, and new categories.

    The batch before is the next smaller ``batch_id`` there is; without one,
    ``event_change`` and ``category_shift`` are null. The leader has the largest
    total, ties by text, and may be the null category. ``new_categories`` are
    those that no earlier batch has, so every category is new exactly once.

    Events are read once, into totals for each batch and category; all else is
    worked out from those.
    """
    cells = checkpointed(events.groupBy("batch_id", "product_category").agg(F.sum(amount()).alias("total"), F.count("*").alias("rows")))
    category, total = F.col("product_category"), F.col("total")
    first = F.struct(total.isNull(), (-total).alias("less"), category.isNull(), category.alias("category"))
    batches = cells.groupBy("batch_id").agg(F.coalesce(F.sum("total"), F.lit(0)).alias("total"), F.sum("total").alias("known"), F.sum("rows").alias("event_count"), F.min(first).alias("top"))
    running = running_sum(batches, "batch_id", "total", "running", batch_bucket())
    compared = with_previous(running, "batch_id", F.struct("event_count", F.col("top.category").alias("category")), "before", batch_bucket())

    seen = cells.where("product_category is not null").groupBy("product_category").agg(F.min("batch_id").alias("batch_id"))
    new = seen.groupBy("batch_id").agg(F.sort_array(F.collect_list("product_category")).alias("new_categories"))
    return compared.join(new, "batch_id", "left").select(
        "batch_id",
        money_double("total").alias("batch_total"),
        "event_count",
        (F.col("event_count") - F.col("before.event_count")).alias("event_change"),
        money_double("running").alias("running_total"),
        F.col("top.category").alias("top_category"),
        half_up_ratio(-F.col("top.less") * 100, F.col("known"), 1).cast("double").alias("top_share_pct"),
        F.when(F.col("before").isNotNull(), ~F.col("top.category").eqNullSafe(F.col("before.category"))).alias("category_shift"),
        F.coalesce("new_categories", F.array().cast("array<string>")).alias("new_categories"),
    )
