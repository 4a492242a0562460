"""What became of every message of the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.functions.time import utc_date
from cartflow.sources.codec import decode_records

LATE_SECONDS = 600
OUTCOMES = ("landed", "quarantined", "repeat", "lost")


def trace_records(records: DataFrame, landed: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Each record's ``partition``, ``offset``, ``arrival_date``, ``outcome`` and whether it landed ``late``.

    ``landed`` and ``quarantined`` are the stored tables themselves. A record
    in neither repeats an event that landed from another record, or is lost.
    Late records landed more than ten minutes after their event time.
    """
    decoded = decode_records(records, keep=("partition", "offset", "timestamp"), fields=("event_id", "timestamp"))
    place = lambda df, partition, offset, outcome: df.select(F.col(partition).alias("partition"), F.col(offset).alias("offset"), F.lit(outcome).alias("found"))
    # Where a record is stored in both, it has landed.
    stored = place(landed, "record_partition", "record_offset", "landed").unionByName(place(quarantined, "partition", "offset", "quarantined"))
    stored = stored.groupBy("partition", "offset").agg(F.min("found").alias("found"))
    ids = landed.select("event_id").distinct().withColumn("known", F.lit(True))
    traced = decoded.withColumnsRenamed({"record_partition": "partition", "record_offset": "offset"}).join(stored, ["partition", "offset"], "left").join(ids, "event_id", "left")
    delay = F.unix_micros("record_timestamp") - F.unix_micros("event_timestamp")
    return traced.select(
        "partition",
        "offset",
        utc_date("record_timestamp").alias("arrival_date"),
        F.coalesce("found", F.when(F.col("known"), "repeat"), F.lit("lost")).alias("outcome"),
        ((F.col("found") == "landed") & (delay > LATE_SECONDS * 1_000_000)).alias("late"),
    )


def audit_landing(traced: DataFrame) -> DataFrame:
    """Per topic partition and arrival date: records by what became of them."""
    counts = {name: F.count_if(F.col("outcome") == name).alias(f"{name}_count") for name in OUTCOMES}
    return traced.groupBy("partition", "arrival_date").agg(
        F.count("*").alias("record_count"), counts["landed"], F.count_if("late").alias("late_count"), counts["quarantined"], counts["repeat"], counts["lost"]
    )
