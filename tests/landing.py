"""Builds small landing folders of purchase events, one file per micro-batch, for stream tests."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

_LOCATION = pa.struct([("country", pa.string()), ("city", pa.string())])
ARROW_SCHEMA = pa.schema(
    [
        ("event_id", pa.string()),
        ("timestamp", pa.string()),
        ("customer_id", pa.string()),
        ("customer_segment", pa.string()),
        ("product_id", pa.string()),
        ("product_category", pa.string()),
        ("product_name", pa.string()),
        ("quantity", pa.int32()),
        ("unit_price", pa.float64()),
        ("total_amount", pa.float64()),
        ("currency", pa.string()),
        ("payment_method", pa.string()),
        ("order_source", pa.string()),
        ("location", _LOCATION),
        ("discount_percentage", pa.float64()),
        ("is_new_customer", pa.bool_()),
        ("device_type", pa.string()),
        ("batch_id", pa.int64()),
        ("arrived_at", pa.timestamp("us", tz="UTC")),
    ]
)


def event(event_id, when: str, amount: float, batch_id: int, category: str = "Books", arrived: str | None = None, **extra):
    """One landed event; ``when`` is ISO event-time text. Values are made up for tests."""
    try:
        arrived_at = dt.datetime.fromisoformat((arrived or when).replace("Z", "+00:00"))
    except (AttributeError, ValueError):
        arrived_at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    row = {
        "event_id": event_id,
        "timestamp": when,
        "customer_id": "customer_1",
        "customer_segment": "Regular",
        "product_id": "product_books_1",
        "product_category": category,
        "product_name": "Books Item 1",
        "quantity": 1,
        "unit_price": amount,
        "total_amount": amount,
        "currency": "USD",
        "payment_method": "PayPal",
        "order_source": "Web",
        "location": {"country": "US", "city": "Paris"},
        "discount_percentage": 0.0,
        "is_new_customer": False,
        "device_type": "Mobile",
        "batch_id": batch_id,
        "arrived_at": arrived_at,
    }
    row.update(extra)
    return row


def write_batch(folder: str, index: int, rows: list[dict]) -> str:
    """Writes one landing file; files get increasing modification times in ``index`` order."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"batch-{index:05d}.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema=ARROW_SCHEMA), path)
    stamp = 1_700_000_000 + index * 10
    os.utime(path, (stamp, stamp))
    return path
