"""Stream jobs over the purchase topic or the landed-events folder.

Each ``start_*`` function takes a streaming DataFrame, an output folder and a
checkpoint folder, starts the query and returns its ``StreamingQuery``. State
(aggregates, deduplication keys) lives in the checkpoint; outputs are written
so that a micro-batch replayed after a failure overwrites what it wrote
before. ``read_*`` functions read a job's output back as a table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from cartflow.functions.money import MONEY, amount, money_double
from cartflow.operators.aggregates import category_totals, day_aggregates, day_columns, ensure_event_time, summarise_cells
from cartflow.operators.customers import lapsed_customers, purchase_days
from cartflow.operators.reach import SUMMARY, customer_reach, reach_summaries
from cartflow.operators.sessions import GAP_SECONDS, customer_sessions, purchases
from cartflow.schema import BATCH_EPOCH, BATCH_SECONDS, extend
from cartflow.sources.codec import decode_records
from cartflow.sources.versions import VersionedFolder
from cartflow.streaming.sinks import overwrite_partitions

AVAILABLE_NOW = {"availableNow": True}
EVERY_10_SECONDS = {"processingTime": "10 seconds"}
LATENESS = "10 minutes"
# Versions of a result rewritten in each micro-batch that stay for readers who have begun with them.
KEPT_VERSIONS = 10
WINDOW = "1 minute"


def _start(writer, checkpoint: str, trigger: dict, name: str | None = None) -> StreamingQuery:
    w = writer.option("checkpointLocation", checkpoint).trigger(**trigger)
    if name:
        w = w.queryName(name)
    return w.start()


def run_to_end(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Waits for an ``availableNow`` query to drain its input; re-raises its failure."""
    query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise query.exception()


def wait_for_rows(query: StreamingQuery, rows: int, poll_seconds: float = 0.2) -> None:
    """Blocks until ``query`` has taken in ``rows`` input rows (for capped generator streams).

    Stopping the query afterwards may cancel a trigger in flight; such a
    trigger only carries rows past the cap, which the generator filters out,
    and its output is never committed to the sink.
    """
    import time

    seen = 0
    counted: set[int] = set()
    while seen < rows:
        if query.exception() is not None:
            raise query.exception()
        for p in query.recentProgress:
            if p["batchId"] not in counted:
                counted.add(p["batchId"])
                seen += p["numInputRows"]
        if seen < rows:
            time.sleep(poll_seconds)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _emit_each_batch(out_dir: str) -> Callable[[DataFrame, int], None]:
    """A batch function that keeps each micro-batch's emitted rows under its micro-batch id."""

    def emit(batch: DataFrame, micro_batch: int) -> None:
        overwrite_partitions(batch.withColumn("micro_batch", F.lit(micro_batch)), f"{out_dir}/emitted", ["micro_batch"])

    return emit


def read_latest_emitted(spark: SparkSession, out_dir: str, keys: Sequence[str], schema) -> DataFrame:
    """Each key's most recently emitted row: the current state of an update-mode job.

    ``max_by`` aggregates partially per task, so a key emitted in every
    micro-batch is reduced before the shuffle.
    """
    emitted = read_or_empty(spark, f"{out_dir}/emitted", extend(schema, ("micro_batch", T.IntegerType())))
    values = [c for c in emitted.columns if c not in list(keys) + ["micro_batch"]]
    latest = emitted.groupBy(*keys).agg(F.max_by(F.struct(*values), "micro_batch").alias("_v"))
    return latest.select(*keys, "_v.*")


def daily_stats_updates(events: DataFrame) -> DataFrame:
    """Whole-day statistics as a streaming aggregate keyed by event date (null date its own group)."""
    ev = ensure_event_time(events)
    return ev.groupBy("event_date").agg(*day_aggregates()).select("event_date", *day_columns())


def start_daily_stats(events: DataFrame, out_dir: str, checkpoint: str, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Keeps whole-day statistics current, emitting only the dates each micro-batch changed."""
    updates = daily_stats_updates(events)
    writer = updates.writeStream.outputMode("update").foreachBatch(_emit_each_batch(out_dir))
    return _start(writer, checkpoint, trigger)


def start_running_total(events: DataFrame, out_dir: str, checkpoint: str, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Keeps one grand total of all amounts and the row count, emitted each micro-batch."""
    totals = events.agg(F.sum(amount()).alias("_total"), F.count(F.lit(1)).alias("event_count")).select(
        money_double(F.coalesce("_total", F.lit(0))).alias("total_amount_sum"), "event_count"
    )
    writer = totals.writeStream.outputMode("update").foreachBatch(_emit_each_batch(out_dir))
    return _start(writer, checkpoint, trigger)


def start_window_totals_complete(events: DataFrame, out_dir: str, checkpoint: str, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """One-minute window totals in complete mode: late rows always count; the full result is rewritten each batch."""
    ev = ensure_event_time(events).where(F.col("event_timestamp").isNotNull())
    agg = ev.groupBy(F.window("event_timestamp", WINDOW).alias("w")).agg(
        F.sum(amount()).alias("_total"), F.count("event_id").alias("window_count")
    )
    out = agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        money_double("_total").alias("window_total"),
        "window_count",
    )

    current = VersionedFolder(events.sparkSession, f"{out_dir}/current", keep=KEPT_VERSIONS)

    def rewrite(batch: DataFrame, micro_batch: int) -> None:
        current.publish(batch.write.parquet)

    return _start(out.writeStream.outputMode("complete").foreachBatch(rewrite), checkpoint, trigger)


def start_top_categories(events: DataFrame, out_dir: str, checkpoint: str, k: int = 20, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Keeps category totals in complete mode and rewrites the full ranking each micro-batch."""
    totals = events.groupBy("product_category").agg(
        F.sum(amount()).alias("_total"), F.count("event_id").alias("transaction_count")
    )

    current = VersionedFolder(events.sparkSession, f"{out_dir}/current", keep=KEPT_VERSIONS)

    def rewrite(batch: DataFrame, micro_batch: int) -> None:
        # ``batch`` holds one row per category; rank it as a small table.
        as_events = batch.select("product_category", money_double("_total").alias("category_total"), "transaction_count")
        ordered = as_events.withColumn(
            "rank",
            F.row_number().over(
                Window.orderBy(F.col("category_total").desc_nulls_last(), F.col("product_category").asc_nulls_last())
            ),
        ).where(F.col("rank") <= k)
        current.publish(ordered.select("rank", "product_category", "category_total", "transaction_count").write.parquet)

    return _start(totals.writeStream.outputMode("complete").foreachBatch(rewrite), checkpoint, trigger)


def start_category_breakdown(events: DataFrame, out_dir: str, checkpoint: str, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Writes each landed batch's category totals, keyed by ``batch_id``, as micro-batches complete.

    Rows are filed under the micro-batch that computed them, so a micro-batch
    replayed after a restart replaces exactly its own rows. One folder per
    micro-batch (not per landed batch) keeps a backfill that carries many
    landed batches at once from creating a folder for each of them.
    """

    def write(batch: DataFrame, micro_batch: int) -> None:
        rows = category_totals(batch, ("batch_id",)).withColumn("micro_batch", F.lit(micro_batch))
        overwrite_partitions(rows, f"{out_dir}/by_batch", ["micro_batch"])

    return _start(events.writeStream.foreachBatch(write), checkpoint, trigger)


def read_category_breakdown(spark: SparkSession, out_dir: str) -> DataFrame:
    """Category totals per landed batch, whatever micro-batches its rows came in."""
    from cartflow.plans.stores import merge_categories

    return merge_categories(read_or_empty(spark, f"{out_dir}/by_batch", f"batch_id bigint, product_category string, _total {MONEY}, transaction_count bigint"))


def start_drop_duplicates(events: DataFrame, out_dir: str, checkpoint: str, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Passes events through with repeated ids removed while the lateness allowance remembers them.

    Rows without an id or a readable event time cannot be matched and pass
    unchanged.
    """
    ev = ensure_event_time(events)
    keyed = ev.where(F.col("event_id").isNotNull() & F.col("event_timestamp").isNotNull())
    unkeyed = ev.where(F.col("event_id").isNull() | F.col("event_timestamp").isNull())
    deduped = keyed.withWatermark("event_timestamp", LATENESS).dropDuplicatesWithinWatermark(["event_id"])
    out = deduped.unionByName(unkeyed)
    writer = out.writeStream.outputMode("append").format("parquet").option("path", f"{out_dir}/events")
    return _start(writer, checkpoint, trigger)


def with_lateness(events: DataFrame, delay: str = LATENESS) -> DataFrame:
    """Events with parsed event time and a watermark ``delay`` behind the largest event time seen.

    Stateful operators downstream drop input older than the watermark and
    evict state it has passed; rows without a readable event time are left
    out, since no lateness can be judged for them.
    """
    ev = ensure_event_time(events).where(F.col("event_timestamp").isNotNull())
    return ev.withWatermark("event_timestamp", delay)


def watermarked_window_totals(events: DataFrame, delay: str = LATENESS) -> DataFrame:
    """One-minute window totals that close once the watermark (max event time less ``delay``) passes them."""
    agg = (
        with_lateness(events, delay)
        .groupBy(F.window("event_timestamp", WINDOW).alias("w"))
        .agg(F.sum(amount()).alias("_total"), F.count("event_id").alias("window_count"))
    )
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        money_double("_total").alias("window_total"),
        "window_count",
    )


def start_window_totals_watermarked(events: DataFrame, out_dir: str, checkpoint: str, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Appends each one-minute window's totals once the 10-minute watermark has closed it."""
    writer = watermarked_window_totals(events).writeStream.outputMode("append").format("parquet").option("path", f"{out_dir}/windows")
    return _start(writer, checkpoint, trigger)


def step_id(ts: str = "timestamp"):
    """The 10-second step of an instant, counted from the batch epoch: the micro-batch it belongs to."""
    epoch_us = F.unix_micros(F.to_timestamp(F.lit(BATCH_EPOCH + "Z")))
    return F.floor((F.unix_micros(F.col(ts)) - epoch_us) / F.lit(BATCH_SECONDS * 1_000_000)).cast("long")


def start_consumer_report(records: DataFrame, out_dir: str, checkpoint: str, trigger: dict = EVERY_10_SECONDS) -> StreamingQuery:
    """Consumes the topic and keeps its report by 10-second arrival step.

    Each micro-batch decodes its records and files what they add to the
    report (totals, categories, detail preview) under its own id, so a replay
    replaces its own part and no trigger reads earlier ones.
    ``read_consumer_report`` puts the parts together.
    """
    from cartflow.plans.stores import write_batch_parts

    def report(batch: DataFrame, micro_batch: int) -> None:
        decoded = decode_records(batch, keep=("timestamp",)).withColumn("batch_id", step_id("record_timestamp"))
        write_batch_parts(decoded, out_dir, micro_batch)

    return _start(records.writeStream.foreachBatch(report), checkpoint, trigger)


def read_consumer_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per step and event date: the step's total and count, and the running total over all steps so far."""
    from cartflow.plans.stores import merge_cells

    return summarise_cells(merge_cells(spark, out_dir)).drop("processed_at")


def start_batch_report(events: DataFrame, out_dir: str, checkpoint: str, trigger: dict = EVERY_10_SECONDS) -> StreamingQuery:
    """Files what each micro-batch of landed events adds to the per-batch report; ``publish_batch_report`` writes the report."""
    from cartflow.plans.stores import write_batch_parts

    return _start(events.writeStream.foreachBatch(lambda batch, tag: write_batch_parts(batch, out_dir, tag)), checkpoint, trigger)


def start_daily_upsert(events: DataFrame, store_dir: str, checkpoint: str, trigger: dict = EVERY_10_SECONDS) -> StreamingQuery:
    """Merges each micro-batch into the whole-day statistics table; a restart goes on after the last one merged."""
    from cartflow.plans.stores import merge_daily_stats

    return _start(events.writeStream.foreachBatch(lambda batch, tag: merge_daily_stats(batch, store_dir, tag)), checkpoint, trigger)


def start_publish(
    messages: DataFrame,
    checkpoint: str,
    fmt: str = "kafka",
    options: dict[str, str] | None = None,
    path: str | None = None,
    trigger: dict = EVERY_10_SECONDS,
) -> StreamingQuery:
    """Publishes a stream of ``key``/``value`` messages to the topic, or to a folder standing in for it.

    Kafka's sink is at-least-once: a failed task is retried, so a message may
    be sent twice but is never dropped; the checkpoint records what was sent.
    """
    writer = messages.writeStream.format(fmt).options(**(options or {}))
    if path is not None:
        writer = writer.option("path", path)
    return _start(writer, checkpoint, trigger)


def start_producer(
    spark: SparkSession,
    rate: float,
    max_events: int,
    seed: int,
    start,
    bands: DataFrame,
    checkpoint: str,
    fmt: str = "kafka",
    options: dict[str, str] | None = None,
    path: str | None = None,
    trigger: dict = EVERY_10_SECONDS,
) -> StreamingQuery:
    """Generates purchases at ``rate`` per second up to ``max_events`` and publishes each as a keyed message."""
    from cartflow.sources.codec import encode_events
    from cartflow.sources.generate import generate_purchase_stream

    rows = max(1, int(rate * 10))
    events = generate_purchase_stream(spark, rate, max_events, seed, start, bands, rows_per_batch=rows)
    return start_publish(encode_events(events), checkpoint, fmt, options, path, trigger)


def start_ledger(events: DataFrame, ledger_dir: str, checkpoint: str, trigger: dict = EVERY_10_SECONDS) -> StreamingQuery:
    """Writes each landed batch's running-total ledger entries: per (batch, date) total and ids counted.

    Entries are filed under their micro-batch, so one that is replayed after a
    restart replaces its own entries; those of a batch that came in several
    micro-batches add up.
    """
    from cartflow.plans.stores import ledger_entries

    def write(batch: DataFrame, micro_batch: int) -> None:
        entries = ledger_entries(batch, written_at=None).withColumn("micro_batch", F.lit(micro_batch))
        overwrite_partitions(entries, ledger_dir, ["micro_batch"])

    return _start(events.writeStream.foreachBatch(write), checkpoint, trigger)


def start_landing(records: DataFrame, parts_dir: str, quarantine_dir: str, checkpoint: str, trigger: dict = EVERY_10_SECONDS, erased_dir: str | None = None) -> StreamingQuery:
    """Lands each micro-batch of topic records: valid events once per id by date, failing records quarantined.

    Landed copies and quarantined records are filed under the micro-batch id,
    so a replay replaces them; an id seen in several micro-batches keeps its
    earliest copy when the table is read or published. Customers listed in
    ``erased_dir`` by then are left out.
    """
    from cartflow.plans.stores import land_records

    def land(batch: DataFrame, micro_batch: int) -> None:
        land_records(batch, parts_dir, quarantine_dir, tag=micro_batch, erased_dir=erased_dir)

    return _start(records.writeStream.foreachBatch(land), checkpoint, trigger)


def start_purchases(events: DataFrame, out_dir: str, checkpoint: str, trigger: dict = EVERY_10_SECONDS) -> StreamingQuery:
    """Files what each micro-batch adds to customers' visits under its id; ``read_sessions`` joins purchases to visits.

    No micro-batch reads what earlier ones wrote, and late purchases extend or
    join visits whenever they come.
    """

    def write(batch: DataFrame, micro_batch: int) -> None:
        overwrite_partitions(purchases(batch).withColumn("micro_batch", F.lit(micro_batch)), f"{out_dir}/purchases", ["micro_batch"])

    return _start(events.writeStream.foreachBatch(write), checkpoint, trigger)


def read_sessions(spark: SparkSession, out_dir: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """All visits so far, each purchase counted once however often it was delivered."""
    schema = f"customer_id string, at timestamp, amount {MONEY}, purchase string"
    return customer_sessions(read_or_empty(spark, f"{out_dir}/purchases", schema), gap_seconds)


def start_reach(events: DataFrame, out_dir: str, checkpoint: str, trigger: dict = EVERY_10_SECONDS) -> StreamingQuery:
    """Files a small summary of each landed batch and date under its micro-batch; ``customer_reach`` merges them."""

    def write(batch: DataFrame, micro_batch: int) -> None:
        overwrite_partitions(reach_summaries(batch).withColumn("micro_batch", F.lit(micro_batch)), f"{out_dir}/summaries", ["micro_batch"])

    return _start(events.writeStream.foreachBatch(write), checkpoint, trigger)


def read_reach(spark: SparkSession, out_dir: str) -> DataFrame:
    """Customers and amounts by day, from the stored summaries alone."""
    return customer_reach(read_or_empty(spark, f"{out_dir}/summaries", SUMMARY))


def start_purchase_days(events: DataFrame, out_dir: str, checkpoint: str, trigger: dict = EVERY_10_SECONDS) -> StreamingQuery:
    """Files the dates on which each micro-batch's customers bought; ``lapsed_customers`` finds who has stopped."""

    def write(batch: DataFrame, micro_batch: int) -> None:
        overwrite_partitions(purchase_days(batch).withColumn("micro_batch", F.lit(micro_batch)), f"{out_dir}/days", ["micro_batch"])

    return _start(events.writeStream.foreachBatch(write), checkpoint, trigger)


def read_lapsed_customers(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts up to the latest purchase, whatever order purchases came in."""
    return lapsed_customers(read_or_empty(spark, f"{out_dir}/days", "customer_id string, event_date date").drop("micro_batch"))
