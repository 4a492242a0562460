"""Readers for the shop's stored Parquet tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a base
folder. Reads are lazy, so Catalyst prunes columns and pushes filters into the
scan of whatever the caller selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PURCHASE_EVENTS = "purchase_events"
PURCHASE_RECORDS = "purchase_records"
PRIOR_LEDGER = "prior_ledger"
PRICE_BANDS = "price_bands"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def purchase_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded events as landed, one row per delivery, with ``batch_id`` and ``arrived_at``."""
    return read_table(spark, base_dir, PURCHASE_EVENTS)


def purchase_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The purchase topic's messages in Kafka's record layout."""
    return read_table(spark, base_dir, PURCHASE_RECORDS)


def prior_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-batch totals written by an earlier run of the running-total job."""
    return read_table(spark, base_dir, PRIOR_LEDGER)


def price_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allowed unit price per category: a handful of rows."""
    return read_table(spark, base_dir, PRICE_BANDS)
