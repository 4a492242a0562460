"""Event and wire schemas, and the vocabulary of generated purchases."""

from __future__ import annotations

from pyspark.sql import types as T

LOCATION_TYPE = T.StructType(
    [
        T.StructField("country", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
    ]
)

# The 17 fields of one purchase event, in wire order; all nullable.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType(), True),
        T.StructField("timestamp", T.StringType(), True),
        T.StructField("customer_id", T.StringType(), True),
        T.StructField("customer_segment", T.StringType(), True),
        T.StructField("product_id", T.StringType(), True),
        T.StructField("product_category", T.StringType(), True),
        T.StructField("product_name", T.StringType(), True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("unit_price", T.DoubleType(), True),
        T.StructField("total_amount", T.DoubleType(), True),
        T.StructField("currency", T.StringType(), True),
        T.StructField("payment_method", T.StringType(), True),
        T.StructField("order_source", T.StringType(), True),
        T.StructField("location", LOCATION_TYPE, True),
        T.StructField("discount_percentage", T.DoubleType(), True),
        T.StructField("is_new_customer", T.BooleanType(), True),
        T.StructField("device_type", T.StringType(), True),
    ]
)

EVENT_FIELDS = [f.name for f in EVENT_SCHEMA.fields]

# Landed events carry where they landed: the micro-batch and the arrival instant.
LANDED_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields
    + [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
    ]
)

# Spark's Kafka source schema; a Parquet folder of these stands in for a topic.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

PRICE_BAND_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType(), False),
        T.StructField("min_price", T.DoubleType(), False),
        T.StructField("max_price", T.DoubleType(), False),
    ]
)

# Fields every event must carry, in the order violations name them.
REQUIRED_FIELDS = [
    "event_id",
    "timestamp",
    "customer_id",
    "product_category",
    "quantity",
    "unit_price",
    "total_amount",
    "currency",
]

# Data-quality rule names, in the order they are reported.
RULES = [
    "missing_field",
    "bad_number",
    "amount_mismatch",
    "duplicate_id",
    "out_of_range",
    "bad_timestamp",
]

# Generator vocabulary: the choice lists of fields that have no table of their own.
CUSTOMER_SEGMENTS = ["Premium", "Regular", "Budget"]
PAYMENT_METHODS = ["Credit Card", "Debit Card", "PayPal", "Bank Transfer"]
ORDER_SOURCES = ["Web", "Mobile App", "Store"]
COUNTRIES = ["US", "CA", "UK", "DE", "FR"]
CITIES = ["New York", "Los Angeles", "Toronto", "London", "Berlin", "Paris"]
DEVICE_TYPES = ["Desktop", "Mobile", "Tablet"]

def extend(schema: T.StructType, *fields: tuple[str, T.DataType]) -> T.StructType:
    """A new schema: ``schema`` followed by ``fields``; the original is left unchanged."""
    return T.StructType(list(schema.fields) + [T.StructField(n, t, True) for n, t in fields])


CURRENCY = "USD"
MAX_DISCOUNT_PERCENT = 25
TOPIC = "shop.purchase-events"

# Micro-batches are whole 10-second steps counted from this instant (UTC).
BATCH_EPOCH = "2026-01-01 00:00:00"
BATCH_SECONDS = 10
