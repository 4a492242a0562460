"""Decoding, encoding and quarantine of topic records against a plain-Python statement of the rules."""

import datetime as dt
import math

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from cartflow.plans import jobs
from cartflow.schema import EVENT_FIELDS, EVENT_SCHEMA, RECORD_SCHEMA
from cartflow.sources.codec import decode_events, encode_events
from cartflow.sources.tables import purchase_records, table_path
from tests import pyref


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    if isinstance(a, tuple) or isinstance(b, tuple):
        return a is not None and b is not None and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def _records(sf):
    return pq.read_table(table_path(sf, "purchase_records")).to_pylist()


def test_quarantine_reasons_match_python_rules(spark, sf001):
    got = {(r["partition"], r["offset"]): r["reason"] for r in jobs.quarantine_undecodable_records(spark, sf001).collect()}
    want = {}
    for rec in _records(sf001):
        _, _, _, _, reason = pyref.decode(rec["value"])
        if reason:
            want[(rec["partition"], rec["offset"])] = reason
    assert got == want
    assert set(want.values()) == {"empty", "malformed", "bad_type"}


def test_encode_then_decode_gives_back_the_fields(spark, sf001):
    events = spark.read.parquet(table_path(sf001, "purchase_events"))
    encoded = encode_events(events)
    decoded = decode_events(encoded.select("value"))
    a = events.select(*EVENT_FIELDS).collect()
    b = decoded.select(*EVENT_FIELDS).collect()
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for name in EVENT_FIELDS:
            assert _same(x[name] if name != "location" else (tuple(x[name]) if x[name] else None),
                         y[name] if name != "location" else (tuple(y[name]) if y[name] else None)), name


def test_encode_keys_by_customer(spark):
    rows = [("a1", " x "), ("a2", ""), ("a3", None)]
    df = spark.createDataFrame(rows, "event_id string, customer_id string")
    full = df.select(*[F.col(f) if f in ("event_id", "customer_id") else F.lit(None).cast(t.dataType).alias(f)
                       for f, t in zip(EVENT_FIELDS, EVENT_SCHEMA.fields)])
    keys = [r["key"] for r in encode_events(full).collect()]
    assert keys == [b" x ", None, None]


def test_decode_handles_odd_values(spark):
    # Made-up messages covering each kind of malformed or mistyped value.
    values = [
        '{"event_id": "e1", "quantity": "2", "unit_price": NaN, "is_new_customer": "yes"}',
        '{"event_id": "e2", "quantity": 2.0, "location": "US/Berlin", "customer_id": 4242}',
        '{"event_id": "e3", "timestamp": "2024-01-15T23:30:00-05:00", "Total_Amount": 5}',
        '{"event_id": "e4", "timestamp": "2024"',
        "null",
        "[1, 2]",
        "",
        None,
        "{}",
        '{"product_name": "Caf\\u00e9", "currency": "Café"}',
    ]
    rec = spark.createDataFrame([(None if v is None else bytearray(v.encode()),) for v in values], "value binary")
    out = decode_events(rec).collect()
    assert out[0]["event_id"] == "e1" and out[0]["quantity"] is None and math.isnan(out[0]["unit_price"])
    assert out[0]["is_new_customer"] is None
    assert out[1]["quantity"] is None and out[1]["location"] is None and out[1]["customer_id"] == "4242"
    assert out[2]["event_timestamp"] == dt.datetime(2024, 1, 16, 4, 30) and out[2]["total_amount"] is None
    assert out[2]["event_date"] == dt.date(2024, 1, 16)
    for i in (3, 4, 5, 6, 7, 8):
        assert all(out[i][f] is None for f in EVENT_FIELDS)
    assert out[9]["product_name"] == "Café" and out[9]["currency"] == "Café"
    assert RECORD_SCHEMA["value"].dataType.typeName() == "binary"


def test_non_finite_numbers_are_written_as_number_tokens(spark):
    df = spark.createDataFrame([(float("nan"), float("inf"), float("-inf"), 'x","unit_price":"NaN')], "unit_price double, total_amount double, discount_percentage double, product_name string")
    full = df.select(*[F.col(f) if f in df.columns else F.lit(None).cast(t.dataType).alias(f) for f, t in zip(EVENT_FIELDS, EVENT_SCHEMA.fields)])
    text = encode_events(full).select(F.col("value").cast("string")).first()[0]
    assert '"unit_price":NaN' in text and '"total_amount":Infinity' in text and '"discount_percentage":-Infinity' in text
    assert 'x\\",\\"unit_price\\":\\"NaN' in text
    back = decode_events(encode_events(full)).first()
    assert math.isnan(back["unit_price"]) and back["total_amount"] == float("inf") and back["discount_percentage"] == float("-inf")
    assert back["product_name"] == 'x","unit_price":"NaN'
    obj, _ = pyref.load_object(text.encode())
    assert math.isnan(obj["unit_price"])
