"""Row-level enrichment: event time, recomputed totals, processing time."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.functions.money import MONEY, SHOWN, cents
from cartflow.functions.time import parse_event_time, utc_date


def with_event_time(events: DataFrame) -> DataFrame:
    """Adds ``event_timestamp`` parsed from the ISO-8601 ``timestamp`` text and its UTC ``event_date``."""
    return events.withColumn("event_timestamp", parse_event_time("timestamp")).withColumn(
        "event_date", utc_date("event_timestamp")
    )


def expected_total(
    quantity: Column | str = "quantity",
    unit_price: Column | str = "unit_price",
    discount: Column | str = "discount_percentage",
) -> Column:
    """Quantity x price x (100 - discount) / 100, exact in decimals, rounded once half up to cents.

    Price is taken to cents and the discount to hundredths first. Null when any
    input is null, NaN or infinite, or when the result is 1e26 or more.
    """
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = cents(unit_price)
    d = (F.col(discount) if isinstance(discount, str) else discount).try_cast("decimal(18,2)")
    exact = F.try_multiply(F.try_multiply(q.cast("decimal(10,0)"), p), F.lit(100).cast("decimal(3,0)") - d)
    return F.round(F.try_divide(exact, F.lit(100)), 2).try_cast(MONEY)


def with_total_amount(events: DataFrame) -> DataFrame:
    """Adds ``expected_total``, the total the price, quantity and discount imply."""
    return events.withColumn("expected_total", expected_total().try_cast(SHOWN))


def with_processing_time(df: DataFrame, as_of: str | _dt.datetime | None = None) -> DataFrame:
    """Adds ``processed_at``: ``as_of`` when given, else one instant per query run."""
    if as_of is None:
        stamp = F.current_timestamp()
    elif isinstance(as_of, _dt.datetime):
        stamp = F.lit(as_of).cast("timestamp")
    else:
        stamp = parse_event_time(F.lit(as_of))
    return df.withColumn("processed_at", stamp)
