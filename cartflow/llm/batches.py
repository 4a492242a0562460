"""Arrow batches of texts, cut into pieces that fit a Python worker."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that a worker turns into Python strings or numpy arrays at a time.
SLICE_BYTES = 1 << 20


def text_slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Consecutive rows holding about ``size`` bytes of ``column``, with those texts; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for row, length in enumerate(lengths):
            if held and held + length > size:
                part = batch.slice(start, row - start)
                yield part, part.column(column).to_pylist()
                start, held = row, 0
            held += length
        part = batch.slice(start)
        yield part, part.column(column).to_pylist()


def with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    """``batch`` with ``name`` replaced."""
    return batch.set_column(batch.schema.get_field_index(name), name, values)
