"""Questions about a whole corpus, asked by bounded chunks of documents.

Finding repeated text means knowing, for billions of hashed keys, what other
documents hold. The corpus is dealt into chunks of a few megabytes. Each chunk
sends its distinct keys, packed into arrays, to the buckets that own them; a
bucket adds up what all chunks said and answers each in the order of its
question. So a key that half of all documents share costs one entry for each
chunk, whatever its number of copies, and no task ever holds more than a chunk
or a bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a chunk, on average, and bytes of text for each bucket of keys.
CHUNK_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20
#: Values that are hashed at a time.
BLOCK = 1 << 16
#: Sorts after every id; rows without an id come last.
NO_ID = np.iinfo(np.int64).max

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads all bits of 64-bit values over all bits, one to one."""
    h = (h ^ h >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ h >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return h ^ h >> np.uint64(31)


def span_hashes(values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """A hash of each span of ``values`` (mixed 64-bit numbers) that depends on its content and not on its place."""
    steps = np.full(len(values) + 1, GOLDEN)
    steps[0] = 1
    powers = np.multiply.accumulate(steps)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=sums[1:])
    steps[1:] = INVERSE
    return mix((sums[ends] - sums[starts]) * np.multiply.accumulate(steps)[starts])


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` values; worked out in blocks that stay in the processor's cache."""
    found = np.empty(max(0, len(values) - width + 1), np.uint64)
    for start in range(0, len(found), BLOCK):
        size = min(BLOCK, len(found) - start)
        found[start : start + size] = span_hashes(values[start : start + size + width - 1], slice(0, size), slice(width, width + size))
    return found


def sliding(least: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """``np.minimum`` or ``np.maximum`` over every run of ``width`` values."""
    done = 1
    while done * 2 <= width:
        values = least(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return least(values[: len(values) - rest], values[rest:]) if rest else values


@dataclass(frozen=True)
class Corpus:
    """Documents as ``chunk``, ``id`` and ``text``, with the number of buckets for their keys."""

    frame: DataFrame
    buckets: int

    def per_chunk(self, work: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        return self.frame.groupBy("chunk").applyInArrow(work, schema)

    def with_answers(self, answers: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        return self.frame.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(work, schema)


def deal(docs: DataFrame, id_col: str, text_col: str, chunk_bytes: int | None = None) -> Corpus:
    """Deals documents into chunks. Ids are whole numbers; a null text counts as empty."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = math.ceil((size + 1) / (chunk_bytes or CHUNK_BYTES))
    dealt = rows.withColumn("chunk", F.pmod(F.xxhash64("id", "text"), F.lit(chunks)).cast("int"))
    return Corpus(dealt.repartition(chunks, "chunk"), math.ceil((size + 1) / BUCKET_BYTES))


def ids_of(table: pa.Table) -> np.ndarray:
    return table.column("id").fill_null(int(NO_ID)).to_numpy()


def shorten(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Keys as they are sent: the bucket in the upper half and 32 bits of the key in the lower.

    Different keys rarely meet in one short key, which may only make something look more frequent than it is.
    """
    return (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32) << np.uint64(32) | keys & np.uint64(0xFFFFFFFF)


def bounds(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket starts in sorted short keys, and where the last one ends."""
    return np.searchsorted(keys, np.arange(buckets + 1, dtype=np.uint64) << np.uint64(32))


def key_bounds(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket starts in sorted full keys, and where the last one ends."""
    return np.r_[np.searchsorted(keys, np.array([(b << 64) // buckets for b in range(buckets)], np.uint64)), len(keys)]


def parcels(table: pa.Table, buckets: np.ndarray, cut: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Rows for ``buckets``: the chunk of ``table``, and from each column, packed, what lies between two ends in ``cut``."""
    used = np.flatnonzero(np.diff(cut))
    packed = {name: pa.array([values[cut[b] : cut[b + 1]].tobytes() for b in used], pa.binary()) for name, values in columns.items()}
    chunk = table.column("chunk")[0].as_py() if table.num_rows else 0
    return pa.table({"bucket": pa.array(buckets[used], pa.int32()), "chunk": pa.array([chunk] * len(used), pa.int32())} | packed)


def unpack(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All packed values, and where each parcel but the first begins."""
    parts = column.to_pylist()
    size = np.dtype(kind).itemsize
    return np.frombuffer(b"".join(parts), kind), np.cumsum([len(p) // size for p in parts])[:-1]


def replies(table: pa.Table, found: np.ndarray, cut: np.ndarray) -> pa.Table:
    """What a bucket tells each chunk, in the order of its question."""
    return table.select(["chunk", "bucket"]).append_column("answer", pa.array([p.tobytes() for p in np.split(found, cut)], pa.binary()))


REPLY = "chunk int, bucket int, answer binary"


def _planes(keys: np.ndarray) -> bytes:
    """Sorted numbers as all their first bytes, then all their second bytes and so on: the last plane compresses to almost nothing."""
    return keys.view(np.uint8).reshape(-1, keys.itemsize).T.tobytes()


def _from_planes(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.concatenate([np.ascontiguousarray(np.frombuffer(p, np.uint8).reshape(size, -1).T).view(kind).ravel() for p in column.to_pylist()])


def totals(corpus: Corpus, keys_of: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """How often each chunk's keys occur in the whole corpus, as answers to give to ``total_of``."""
    buckets = corpus.buckets

    def ask(table: pa.Table) -> pa.Table:
        keys, counts = np.unique(shorten(keys_of(table), buckets), return_counts=True)
        cut, low = bounds(keys, buckets), keys.astype(np.uint32)
        sent = parcels(table, np.arange(buckets), cut, counts=counts.astype(np.uint32))
        return sent.append_column("keys", pa.array([_planes(low[a:b]) for a, b in zip(cut, cut[1:], strict=False) if a < b], pa.binary()))

    def answer(table: pa.Table) -> pa.Table:
        counts, cut = unpack(table.column("counts"), np.uint32)
        _, which = np.unique(_from_planes(table.column("keys"), np.uint32), return_inverse=True)
        return replies(table, np.bincount(which, counts).astype(np.uint32)[which], cut)

    asked = corpus.per_chunk(ask, "bucket int, chunk int, counts binary, keys binary")
    return asked.groupBy("bucket").applyInArrow(answer, REPLY)


def joined_answers(answers: pa.Table, kind: type) -> np.ndarray:
    """A chunk's answers in the order of its sorted short keys."""
    parts = answers.sort_by("bucket").column("answer").to_pylist()
    return np.frombuffer(b"".join(parts), kind)


def total_of(keys: np.ndarray, answers: pa.Table, buckets: int) -> np.ndarray:
    """The corpus-wide total of each key that the chunk asked about."""
    if not len(keys):
        return np.zeros(0, np.uint32)
    _, which = np.unique(shorten(keys, buckets), return_inverse=True)
    return joined_answers(answers, np.uint32)[which]
