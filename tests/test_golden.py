"""Small hand-built inputs with known answers: rule violations and two published report batches."""

from pyspark.sql import functions as F

from cartflow.functions.money import dollar_text
from cartflow.operators import aggregates
from tests.landing import ARROW_SCHEMA, event


def _events(spark, rows):
    import pyarrow as pa

    return spark.createDataFrame(pa.Table.from_pylist(rows, schema=ARROW_SCHEMA).to_pandas())


def _documented(**changes):
    # The documented example purchase: 2 x 149.99 with 5% off = 284.98. Values are made up for tests.
    base = event("evt-1", "2024-01-15T10:30:45.123Z", 284.98, 1, "Electronics", quantity=2, unit_price=149.99, discount_percentage=5.0)
    base.update(changes)
    return base


def test_null_id_adds_to_totals_but_not_counts(spark):
    rows = [_documented(), _documented(event_id=None)]
    day = aggregates.daily_figures(_events(spark, rows)).collect()[0]
    assert day["daily_total"] == 569.96 and day["transaction_count"] == 1
    assert day["avg_transaction_amount"] == 284.98


def _published_batches(spark):
    # Amounts of the two published demo batches (some chosen to reach their totals).
    batches = {
        1: {"Electronics": [6611.35, 2166.30, 2321.64, 509.59, 4983.68], "Sports": [887.79, 200.00, 177.71], "Clothing": [599.44]},
        2: {
            "Home": [272.83, 1000.00, 1000.00, 987.88],
            "Clothing": [522.28, 300.00, 293.14],
            "Sports": [789.18, 286.46],
            "Books": [100.00, 124.88],
        },
    }
    rows, n = [], 0
    for batch, cats in batches.items():
        for cat, amounts in cats.items():
            for a in amounts:
                n += 1
                rows.append(event(f"e{n}", "2025-06-26T07:11:11Z", a, batch, cat))
    return _events(spark, rows)


def test_published_batches(spark):
    ev = _published_batches(spark)
    totals = {r["batch_id"]: (r["batch_total"], r["running_total"]) for r in aggregates.running_total_by_batch(ev).collect()}
    assert totals == {1: (18457.5, 18457.5), 2: (5676.65, 24134.15)}
    avg = {r["batch_id"]: r["average_amount"] for r in aggregates.average_purchase(ev, by=("batch_id",)).collect()}
    assert avg == {1: 2050.83, 2: 516.06}
    shares = {(r["batch_id"], r["product_category"]): r["share_pct"] for r in aggregates.category_share(ev, by=("batch_id",)).collect()}
    assert shares == {
        (1, "Electronics"): 89.9,
        (1, "Sports"): 6.9,
        (1, "Clothing"): 3.2,
        (2, "Home"): 57.4,
        (2, "Clothing"): 19.6,
        (2, "Sports"): 18.9,
        (2, "Books"): 4.0,
    }
    summary = aggregates.daily_summary(ev, as_of="2026-04-01T00:00:00Z").orderBy("batch_id").collect()
    assert [(r["daily_total"], r["transaction_count"], r["running_total"]) for r in summary] == [
        (18457.5, 9, 18457.5),
        (5676.65, 11, 24134.15),
    ]
    text = ev.sparkSession.range(1).select(dollar_text(F.lit(24134.15)).alias("t")).first()["t"]
    assert text == "$24,134.15"
