"""Column functions: cents rounding, exact ratios, event-time parsing, dollar text."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cartflow.functions.money import cents, dollar_text, half_up_ratio
from cartflow.functions.time import format_utc_seconds, parse_event_time, utc_date, zone_date
from cartflow.operators.enrich import expected_total


def test_cents_rounds_half_up_and_drops_non_finite(spark):
    df = spark.createDataFrame([(1.005,), (-0.125,), (2.675,), (float("nan"),), (float("inf"),), (None,)], "x double")
    assert [r[0] for r in df.select(cents("x")).collect()] == [Decimal("1.01"), Decimal("-0.13"), Decimal("2.68"), None, None, None]


def test_expected_total_rounds_once(spark):
    # 1 x 10.10 x 75% = 7.575 exactly: half up gives 7.58 where binary floats give 7.57.
    df = spark.createDataFrame([(1, 10.10, 25.0), (2, 149.99, 5.0), (None, 1.0, 0.0), (1, float("nan"), 0.0), (-1, 2.5, 0.0)], "q int, p double, d double")
    got = [r[0] for r in df.select(expected_total("q", "p", "d")).collect()]
    assert got == [Decimal("7.58"), Decimal("284.98"), None, None, Decimal("-2.50")]


def test_half_up_ratio_is_exact(spark):
    df = spark.createDataFrame([("1.00", "8.00"), ("1.00", "3.00"), ("-1.00", "8.00"), ("1.00", "0.00")], "a string, b string")
    df = df.select(F.col("a").cast("decimal(18,2)").alias("a"), F.col("b").cast("decimal(18,2)").alias("b"))
    got = [r[0] for r in df.select(half_up_ratio(F.col("a") * 100, F.col("b"), 1)).collect()]
    assert [None if g is None else float(g) for g in got] == [12.5, 33.3, -12.5, None]


def test_dollar_text(spark):
    df = spark.createDataFrame([(18457.5,), (0.0,), (-1234.5,), (1234567.891,)], "x double")
    assert [r[0] for r in df.select(dollar_text("x")).collect()] == ["$18,457.50", "$0.00", "$-1,234.50", "$1,234,567.89"]


def test_event_time_parsing_ignores_the_session_zone(spark):
    texts = [
        "2024-01-15T10:30:45.123Z",
        "2024-01-15T23:30:00-05:00",
        "2024-01-15T10:30:45",
        "2024-01-15T10:30:45.1234567Z",
        "2024",
        "2024-01-15",
        "1705315845123",
        "2024-03-10T02:30:00Z",
        " 2024-01-15T10:30:45Z",
        "2024-02-30T00:00:00Z",
        "2024-01-15T24:00:00Z",
        "",
        None,
    ]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_event_time("t").alias("ts"))
        rows = df.select(
            F.unix_micros("ts").alias("us"), utc_date("ts").alias("d"), format_utc_seconds("ts").alias("txt"), zone_date("ts", "+07:00").alias("z")
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    epoch = dt.datetime(1970, 1, 1)
    us = [None if r["us"] is None else epoch + dt.timedelta(microseconds=r["us"]) for r in rows]
    assert us[:3] == [dt.datetime(2024, 1, 15, 10, 30, 45, 123000), dt.datetime(2024, 1, 16, 4, 30), dt.datetime(2024, 1, 15, 10, 30, 45)]
    assert us[3] is None
    assert us[4:7] == [None, None, None]
    assert us[7] == dt.datetime(2024, 3, 10, 2, 30)
    # 02:30 UTC on this day falls in the Los Angeles daylight-saving gap; UTC text must not move.
    assert rows[7]["txt"] == "2024-03-10 02:30:00" and str(rows[7]["d"]) == "2024-03-10" and str(rows[7]["z"]) == "2024-03-10"
    assert all(u is None for u in us[8:])
    assert [str(r["d"]) for r in rows[:3]] == ["2024-01-15", "2024-01-16", "2024-01-15"]
    assert rows[0]["txt"] == "2024-01-15 10:30:45"
    assert [str(r["z"]) for r in rows[:3]] == ["2024-01-15", "2024-01-16", "2024-01-15"]


def test_zone_dates_follow_named_zones_across_daylight_saving(spark):
    df = spark.createDataFrame([("2024-03-10T04:30:00Z",), ("2024-03-10T06:30:00Z",), ("2024-11-03T04:30:00Z",), ("2024-11-03T05:30:00Z",)], "t string")
    got = [str(r[0]) for r in df.select(zone_date(parse_event_time("t"), "America/New_York")).collect()]
    # 23:30 EST on the 9th, 01:30 EST on the 10th, 00:30 EDT on 3 Nov, 01:30 EDT/EST on 3 Nov.
    assert got == ["2024-03-09", "2024-03-10", "2024-11-03", "2024-11-03"]
