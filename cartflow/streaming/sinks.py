"""Sinks that make replays harmless.

``foreachBatch`` is at-least-once: after a failure Spark runs the last
micro-batch again. Every write here replaces exactly the partitions the batch
owns (dynamic partition overwrite), so running a batch twice leaves the same
files as running it once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cartflow.schema import TOPIC


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Writes ``df`` under ``path``, replacing only the partitions it has rows for.

    Rows are rebalanced on the partition columns first: adaptive execution
    keeps a small partition in one task (one file) and splits a large one
    over several tasks by size, so neither tiny files nor one oversized
    writer task result, even when every row shares one partition value.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def kafka_sink_options(bootstrap_servers: str, topic: str = TOPIC, acks: str = "all", linger_ms: int = 1000, batch_bytes: int = 16_384, retries: int = 3) -> dict[str, str]:
    """Producer settings for Spark's Kafka sink: keyed messages on the purchase topic."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "topic": topic,
        "kafka.acks": acks,
        "kafka.linger.ms": str(linger_ms),
        "kafka.batch.size": str(batch_bytes),
        "kafka.retries": str(retries),
    }


def write_records(messages: DataFrame, fmt: str = "kafka", options: dict[str, str] | None = None, path: str | None = None) -> None:
    """Publishes ``key``/``value`` messages to the topic, or appends them to a folder standing in for it.

    Spark's Kafka sink retries a failed task, so a message may be sent twice
    but is never dropped.
    """
    writer = messages.write.options(**(options or {}))
    if fmt == "kafka":
        writer.format("kafka").save()
    else:
        writer.mode("append").format(fmt).save(path)
