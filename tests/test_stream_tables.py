"""Stream and store jobs over the stored tables give the same rows as their table forms."""

from pyspark.sql import functions as F

from cartflow.operators import aggregates, ranking
from cartflow.plans import jobs, streams, tables
from cartflow.sources.codec import decode_events
from cartflow.sources.tables import purchase_events


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_daily_stats_stream(spark, sf001):
    want = aggregates.daily_figures(purchase_events(spark, sf001))
    assert _rows(streams.daily_stats_stream(spark, sf001)) == _rows(want)


def test_running_total_stream(spark, sf001):
    want = aggregates.average_purchase(purchase_events(spark, sf001)).select("total_amount_sum", "event_count")
    assert _rows(streams.running_total_stream(spark, sf001)) == _rows(want)


def test_window_totals_stream_complete(spark, sf001):
    want = aggregates.window_totals(purchase_events(spark, sf001)).drop("timestamp")
    assert _rows(streams.window_totals_stream_complete(spark, sf001)) == _rows(want)


def test_top_categories_stream(spark, sf001):
    assert _rows(streams.top_categories_stream(spark, sf001)) == _rows(tables.top_categories(spark, sf001))


def test_category_breakdown_stream(spark, sf001):
    assert _rows(streams.category_breakdown_stream(spark, sf001)) == _rows(tables.category_breakdown_per_batch(spark, sf001))


def test_batch_report_returns_the_daily_summary(spark, sf001):
    assert _rows(jobs.batch_report(spark, sf001)) == _rows(tables.daily_summary_per_batch(spark, sf001))


def test_daily_stats_upsert(spark, sf001):
    events = purchase_events(spark, sf001)
    figures = aggregates.daily_figures(events).where(F.col("event_date").isNotNull())
    last = aggregates.ensure_event_time(events).groupBy("event_date").agg(F.max("batch_id").alias("last_batch_id"))
    assert _rows(jobs.daily_stats_upsert(spark, sf001)) == _rows(figures.join(last, "event_date"))


def test_reprocess_dates(spark, sf001):
    decoded = decode_events(jobs.purchase_records(spark, sf001))
    want = aggregates.daily_figures(decoded).where(F.col("event_date").between("2026-03-10", "2026-03-12"))
    assert _rows(jobs.reprocess_dates(spark, sf001)) == _rows(want)


def test_producer_messages_decode_to_the_generated_events(spark, sf001):
    published = decode_events(jobs.purchase_producer(spark, sf001)).drop("event_timestamp", "event_date")
    n = purchase_events(spark, sf001).count()
    generated = jobs.generate_purchases(spark, n, jobs.GENERATOR_SEED, jobs.GENERATOR_START, jobs.price_bands(spark, sf001), rate=jobs.PRODUCER_RATE)
    assert _rows(published) == _rows(generated)


def test_stream_generator_equals_the_table_generator_at_its_rate(spark, sf001):
    got = jobs.purchase_stream_generator(spark, sf001)
    n = purchase_events(spark, sf001).count()
    want = jobs.generate_purchases(spark, n, jobs.GENERATOR_SEED, jobs.GENERATOR_START, jobs.price_bands(spark, sf001), rate=1000.0)
    assert _rows(got) == _rows(want)


def test_top_customers_rank_the_hot_customer(spark, sf001):
    top = ranking.top_customers(purchase_events(spark, sf001), 1).collect()
    assert len(top) == 30
