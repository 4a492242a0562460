"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Scores are exact inner products of whole-numbered vectors. To get several from
one multiplication, the components of several candidates are biased so that
none is negative, and put side by side into separate fields of one wide whole
number. Each component of an anchor is multiplied with it once; the sums stay
within their fields, from which the scores are read. The wide number has 53
bits, which a double holds exactly, so the products run as matrix products.

Anchors and rows are dealt into blocks and segments of bounded size. A first
pass over anchors and segments finds the positives, a second the negatives that
lie within the bounds which the positives set.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows in a segment, anchors in a block, and scores that a task holds at a time.
SEGMENT = 8192
BLOCK = 16_384
HELD = 1 << 21
#: Bits of a wide number.
WIDE = 53


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The inner product of each anchor with each row, all whole numbers."""
    low_a, low_r = int(anchors.min()), int(rows.min())
    a, r = anchors - low_a, rows - low_r
    bits = max(1, (rows.shape[1] * int(a.max()) * int(r.max())).bit_length())
    fields = WIDE // bits
    if not fields:
        return anchors @ rows.T
    packed = np.zeros((math.ceil(len(r) / fields), r.shape[1]), np.int64)
    for field in range(fields):
        part = r[field::fields]
        packed[: len(part)] |= part << (bits * field)
    product = (a.astype(float) @ packed.T.astype(float)).astype(np.int64)
    found = np.empty((len(a), len(packed) * fields), np.int64)
    for field in range(fields):
        found[:, field::fields] = product >> (bits * field) & ((1 << bits) - 1)
    bias = low_r * a.sum(1)[:, None] + low_a * r.sum(1) + rows.shape[1] * low_a * low_r
    return found[:, : len(r)] + bias


class Ranking:
    """Keys that order each anchor's scores, ties to the earlier row: the place of the score, then the row counted from the last one."""

    def __init__(self, found: np.ndarray):
        self.low, self.high, self.rows = int(found.min()), int(found.max()), found.shape[1]
        self.shift = self.rows.bit_length()
        # Scores that lie too far apart for a key are numbered instead.
        self.distinct = None if self.high - self.low < 1 << (62 - self.shift) else np.unique(found)
        self.keys = self.below(found) << self.shift | np.arange(self.rows)[::-1]

    def below(self, score: np.ndarray) -> np.ndarray:
        """How many places lie below ``score``."""
        return np.clip(score, self.low, self.high + 1) - self.low if self.distinct is None else np.searchsorted(self.distinct, score)

    def read(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and score of a key."""
        place = key >> self.shift
        return self.rows - 1 - (key & ((1 << self.shift) - 1)), place + self.low if self.distinct is None else self.distinct[place]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().astype(np.int64).reshape(len(column), -1)


def _chunks(n: int, width: int) -> list[slice]:
    step = max(1, HELD // width)
    return [slice(i, i + step) for i in range(0, n, step)]


def find_positives(rows: pa.Table, anchors: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows of each anchor's label in one segment, itself left out."""
    rows = rows.sort_by("id")
    ids, labels, vectors = rows.column("id").to_numpy(), rows.column("label").to_numpy(), _matrix(rows.column("vector"))
    anchor_ids, anchor_labels, asked = anchors.column("id").to_numpy(), anchors.column("label").to_numpy(), _matrix(anchors.column("vector"))
    out = []
    for label in np.intersect1d(labels, anchor_labels):
        same, own = np.flatnonzero(labels == label), np.flatnonzero(anchor_labels == label)
        for part in _chunks(len(own), len(same)):
            ranking = Ranking(scores(asked[own[part]], vectors[same]))
            keys = ranking.keys
            keys[anchor_ids[own[part]][:, None] == ids[same]] = -1
            best = np.sort(np.partition(keys, max(0, keys.shape[1] - k), axis=1)[:, -k:], axis=1)
            which, key = np.repeat(own[part], best.shape[1]), best.ravel()
            which, key = which[key >= 0], key[key >= 0]
            row, score = ranking.read(key)
            out.append((anchor_ids[which], ids[same][row], score))
    columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), columns, strict=True)))


def find_negatives(rows: pa.Table, anchors: pa.Table, k: int, least: int, most: int) -> pa.Table:
    """For each anchor and positive, the ``k`` best rows of other labels in one segment that lie within the bounds."""
    rows = rows.sort_by("id")
    ids, labels, vectors = rows.column("id").to_numpy(), rows.column("label").to_numpy(), _matrix(rows.column("vector"))
    anchor_ids, anchor_labels, asked = anchors.column("id").to_numpy(), anchors.column("label").to_numpy(), _matrix(anchors.column("vector"))
    positives, out = anchors.column("positives").to_pylist(), []
    for part in _chunks(len(anchor_ids), len(ids)):
        ranking = Ranking(scores(asked[part], vectors))
        keys = np.where(anchor_labels[part][:, None] == labels, -1, ranking.keys)
        keys.sort(axis=1)
        for anchor, own, found in zip(anchor_ids[part], keys, positives[part], strict=True):
            score = np.array([p["score"] for p in found])
            # 100 n lies between least p and most p; whole numbers, so the bounds are rounded inwards.
            starts, ends = (np.searchsorted(own, ranking.below(bound) << ranking.shift) for bound in (-(-score * least // 100), score * most // 100 + 1))
            for p, a, b in zip(found, starts, ends, strict=True):
                rows_found, their_scores = ranking.read(own[max(a, b - k) : b])
                out += [(anchor, p["id"], p["score"], i, n) for i, n in zip(ids[rows_found], their_scores, strict=True)]
    columns = np.array(out, np.int64).reshape(-1, 5).T
    return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"), columns, strict=True)))


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: F.Column,
    positives: int = 5,
    negatives: int = 3,
    least: int = 50,
    most: int = 95,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For each row that ``is_anchor`` picks and each of its ``positives`` best rows of the same label, the best rows of other labels.

    Components count as ``floor(scale * x)``; a score is the inner product with
    the anchor, ties go to the smaller id. A negative scores from ``least`` to
    ``most`` hundredths of its positive; the first ``negatives`` are returned:
    ``anchor_id, positive_id, rank`` from 1, ``negative_id, positive_score,
    negative_score``. Where there are fewer positives or negatives, all are.

    Rows without id or label take no part, nor do vectors that are null, of
    another length than most, that hold a null or non-finite number, or so
    large a one that scores would pass 64 bits. Of rows that share an id, one
    counts. Other columns are not read.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"), is_anchor.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0))
    total, length = rows.agg(F.count("*"), F.mode(F.size("vector"))).first()
    result = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    if not total:
        return vectors.sparkSession.createDataFrame([], result)
    largest = math.isqrt((1 << 62) // length) // scale
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < largest))
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("int"))
    rows = rows.where((F.size("vector") == length) & usable).select("id", F.struct("label", whole.alias("vector"), F.coalesce("asks", F.lit(False)).alias("asks")).alias("row"))
    rows = rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*").checkpoint()

    segments, blocks = math.ceil(total / SEGMENT), math.ceil((rows.where("asks").count() + 1) / BLOCK)
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    index = rows.select(dealt(segments).alias("segment"), numbers(blocks).alias("block"), "id", "label", "vector").groupBy("segment", "block")
    ask = lambda anchors: index.cogroup(anchors.select(numbers(segments).alias("segment"), dealt(blocks).alias("block"), *[F.col(c).alias(c) for c in anchors.columns]).groupBy("segment", "block"))

    best = lambda by, score, other: F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(score), other))
    anchors = rows.where("asks").select("id", "label", "vector")
    near = ask(anchors).applyInArrow(lambda r, a: find_positives(r, a, positives), "anchor_id bigint, positive_id bigint, positive_score bigint")
    near = near.withColumn("rank", best(["anchor_id"], "positive_score", "positive_id")).where(F.col("rank") <= positives)
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))

    found = ask(anchors.join(near, "id")).applyInArrow(lambda r, a: find_negatives(r, a, negatives, least, most), "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    found = found.withColumn("rank", best(["anchor_id", "positive_id"], "negative_score", "negative_id")).where(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
