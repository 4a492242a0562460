"""Nearest neighbours by the order in which vectors see a few pivots.

Close vectors have the same pivots near them, in about the same order. Each
vector is posted under its nearest pivots together with their ranks. A query
walks the lists of its own nearest pivots, which adds up the footrule distance
between its order and every vector's; the best of that ranking are compared
with the query exactly.

The index is built in segments of bounded size, and blocks of queries visit
every segment, so no list grows with the data and a vector that occurs a
million times is spread like any other.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Pivots, drawn from a sample of PIVOT_SAMPLE rows so that they differ from each other.
PIVOTS = 256
PIVOT_SAMPLE = 2048
#: Nearest pivots under which a vector is posted.
POSTED = 64
#: Share of a segment's vectors, best footrule distance first, that is compared exactly. Random directions in 64 dimensions, the hardest case, need 0.2 for a recall of 0.98; the rest is for data with large groups of near copies.
COMPARED = 0.3
#: Vectors in a segment and queries in a block.
SEGMENT = 16_384
BLOCK = 1024


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy()
    return flat.reshape(len(column), -1)


def choose_pivots(sample: np.ndarray) -> np.ndarray:
    """Up to PIVOTS vectors of the sample that lie apart: near copies of one vector would all say the same about others."""
    away = np.sqrt(np.maximum(((sample**2).sum(1)[:, None] + (sample**2).sum(1) - 2 * sample @ sample.T), 0))
    apart, chosen = np.median(away) / 2, [0]
    for i in range(1, len(sample)):
        if len(chosen) < PIVOTS and away[i, chosen].min() > apart:
            chosen.append(i)
    return sample[chosen]


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each vector its POSTED nearest pivots, nearest first."""
    away = (pivots**2).sum(1) - 2 * vectors @ pivots.T
    return np.argsort(away, axis=1, kind="stable")[:, :POSTED]


def search_segment(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, pivots: np.ndarray, k: int, compared: float = COMPARED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and distance of the ``k`` nearest found in one segment, for each query."""
    # Of equal vectors only the k + 1 smallest ids can be among the nearest of any query, itself one of them.
    _, which = np.unique(np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.itemsize * vectors.shape[1]))).ravel(), return_inverse=True)
    by_copy = np.lexsort((ids, which))
    start = np.flatnonzero(np.r_[True, which[by_copy][1:] != which[by_copy][:-1]])
    place = np.arange(len(ids)) - np.repeat(start, np.diff(np.r_[start, len(ids)]))
    few = by_copy[place <= k]
    vectors, ids = vectors[few], ids[few]
    order = nearest_pivots(vectors, pivots)
    posted = order.shape[1]
    flat = np.argsort(order, axis=None, kind="stable")
    lists = np.split(flat, np.searchsorted(order.ravel()[flat], np.arange(1, len(pivots))))
    # Two orders that share a pivot at ranks i and j are closer by 2 (posted - max(i, j)) than two that share none.
    rows, ranks = [x // posted for x in lists], [(x % posted).astype(np.float32) for x in lists]
    count = min(len(ids), max(4 * k, math.ceil(len(ids) * compared)))
    found = []
    for query, own, near in zip(queries, query_ids, nearest_pivots(queries, pivots), strict=True):
        close = np.zeros(len(ids), np.float32)
        for rank, pivot in enumerate(near):
            close[rows[pivot]] += posted - np.maximum(ranks[pivot], rank)
        best = np.argpartition(-close, count - 1)[:count]
        best = best[ids[best] != own]
        away = np.sqrt(((vectors[best] - query) ** 2).sum(1))
        first = np.lexsort((ids[best], away))[:k]
        found.append((np.full(len(first), own), ids[best][first], away[first]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def nearest_neighbours(vectors: DataFrame, is_query: F.Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each row that ``is_query`` picks: ``query_id``, ``rank`` from 1, ``id_col``, ``score``.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id, and a query is not its own neighbour. With fewer than ``k``
    other vectors, all are returned. Rows without an id take no part, nor do
    vectors that are null, zero, of another length than most, or that hold a
    null or non-finite number; of rows that share an id, one counts. Other
    columns are not read.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull()).where(finite & F.exists("vector", lambda x: x != 0))
    total, length = rows.agg(F.count("*"), F.mode(F.size("vector"))).first()
    result = f"query_id bigint, {id_col} bigint, score double"
    if not total:
        return vectors.sparkSession.createDataFrame([], f"query_id bigint, rank int, {id_col} bigint, score double")
    rows = rows.where(F.size("vector") == length).groupBy("id").agg(F.min(F.struct("vector", "asks")).alias("row")).select("id", "row.*")
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(PIVOT_SAMPLE).select("vector").collect()
    pivots = choose_pivots(np.array([r.vector for r in sample]))

    segments, blocks = math.ceil(total / SEGMENT), math.ceil((rows.where("asks").count() + 1) / BLOCK)
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    index = rows.select(dealt(segments).alias("segment"), numbers(blocks).alias("block"), "id", "vector")
    queries = rows.where("asks").select(numbers(segments).alias("segment"), dealt(blocks).alias("block"), "id", "vector")

    def search(segment: pa.Table, asked: pa.Table) -> pa.Table:
        if segment.num_rows and asked.num_rows:
            found = search_segment(_vectors(segment.column("vector")), segment.column("id").to_numpy(), _vectors(asked.column("vector")), asked.column("id").to_numpy(), pivots, k)
        else:
            found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        return pa.table(dict(zip(("query_id", id_col, "score"), found, strict=True)))

    near = index.groupBy("segment", "block").cogroup(queries.groupBy("segment", "block")).applyInArrow(search, result)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", id_col))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")
