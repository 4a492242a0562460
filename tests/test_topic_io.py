"""Topic readers and writers: Kafka settings, and a folder of records standing in for the topic."""

import os

from cartflow.schema import RECORD_SCHEMA, TOPIC
from cartflow.sources.codec import decode_events, encode_events
from cartflow.sources.tables import purchase_events
from cartflow.streaming.sinks import kafka_sink_options, write_records
from cartflow.streaming.sources import kafka_source_options, read_records


def test_kafka_source_options():
    opts = kafka_source_options("broker:9092", max_offsets_per_trigger=5000, min_partitions=64)
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": TOPIC,
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
        "maxOffsetsPerTrigger": "5000",
        "minPartitions": "64",
    }


def test_kafka_sink_options_carry_the_producer_settings():
    opts = kafka_sink_options("broker:9092")
    assert opts["topic"] == TOPIC and opts["kafka.acks"] == "all" and opts["kafka.linger.ms"] == "1000"
    assert opts["kafka.batch.size"] == "16384" and opts["kafka.retries"] == "3"


def test_records_folder_round_trip(spark, sf0001, scratch_dir):
    topic_dir = os.path.join(scratch_dir, "topic")
    events = purchase_events(spark, sf0001)
    write_records(encode_events(events), fmt="parquet", path=topic_dir)
    records = read_records(spark, "parquet", path=topic_dir, streaming=False)
    assert records.count() == events.count()
    decoded = decode_events(records.select("value"))
    assert decoded.count() == events.count()
    assert set(RECORD_SCHEMA.fieldNames()) >= {"key", "value"}
