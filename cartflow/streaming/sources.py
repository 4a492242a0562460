"""Streaming sources: the purchase topic (Kafka, or a folder of records) and landed events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartflow.schema import LANDED_SCHEMA, RECORD_SCHEMA, TOPIC


def kafka_source_options(
    bootstrap_servers: str,
    topic: str = TOPIC,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = True,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> dict[str, str]:
    """Options for Spark's Kafka source subscribed to the purchase topic."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return opts


def read_records(
    spark: SparkSession,
    fmt: str = "kafka",
    options: dict[str, str] | None = None,
    path: str | None = None,
    streaming: bool = True,
) -> DataFrame:
    """The purchase topic's records, as a stream or a table.

    ``fmt="kafka"`` reads the topic through Spark's Kafka connector with
    ``options`` (see ``kafka_source_options``). Any other format reads a
    folder of records in Kafka's layout, which is how the topic is replayed
    and tested without a broker.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        reader = spark.readStream if streaming else spark.read
        return reader.format("kafka").options(**opts).load()
    reader = (spark.readStream if streaming else spark.read).format(fmt).schema(RECORD_SCHEMA).options(**opts)
    return reader.load(path)


def stored_table(base_dir: str, name: str) -> str:
    """A path that a file stream can read, whether the table is one file or a folder of part files.

    A file stream takes folders and patterns but no plain file; this pattern matches the table's own path alone.
    """
    return f"{base_dir.rstrip('/')}/{name}.parque[t]"


def read_landed_events(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed purchase events as a stream over a Parquet folder.

    New files are picked up oldest first; ``max_files_per_trigger`` bounds
    each micro-batch of a live stream or a long backfill.
    """
    reader = spark.readStream.schema(LANDED_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_record_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic replayed from a Parquet folder of records, as a stream."""
    opts = {"latestFirst": "false"}
    if max_files_per_trigger:
        opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
    return read_records(spark, "parquet", opts, path)
