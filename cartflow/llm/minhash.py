"""Near copies among documents, found by the coordinates of their MinHash signatures.

A signature holds COORDINATES minima of a document's word pairs, each under a
hash of its own. Two documents agree in a coordinate with the probability of
their similarity, so similar ones agree in MATCHES or more, and in SHARED of
the first LISTED; about one pair in a million at the limit of similarity does
not, and then still has its other links. Every value of the first LISTED
coordinates has a list of the documents that hold it.

Similar documents share two lists even if each skips the SHARED - 2 longest of
its own. So the lists are merged from the rarest values on, and what half of
all documents share is skipped. Lists that are long all the same, as in large
groups of copies, are cut up by a second value that both documents have.

Documents with equal word pairs stand for each other. Those whose signatures
agree are gathered into clusters, so that every link lies within a cluster, and
only the texts of a cluster are compared by their full sets. Neither step lists
its pairs: both look for the links that connect documents, and a document needs
no comparison with those that it is already connected to.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.batches import text_slices
from cartflow.llm.chunks import GOLDEN, mix, span_hashes
from cartflow.llm.components import components
from cartflow.llm.jaccard import shingle_sets

#: Words in a shingle, and the share of two sets' union that their intersection needs for a link, in hundredths.
SHINGLE = 2
LEAST = 80
#: Coordinates of a signature, and those in which linked documents agree at least.
COORDINATES = 128
MATCHES = 80
#: Coordinates whose values have lists, and how many of these lists linked documents share at least.
LISTED = 32
SHARED = 14
#: Documents in a list from which on it is cut up, and in a tile.
LONG = 16_384
#: Shingles of a cluster that are compared at a time; a larger cluster is laid out in several blocks.
BLOCK_SHINGLES = 1 << 20
#: Documents of a large cluster, about, that every block holds, so that its blocks become connected.
PIVOTS = 64

_SEEDS = mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64) * GOLDEN).reshape(2, -1)


def signatures(keys: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """The minima of each non-empty set between two ends in ``cut``, 32 bits of them."""
    starts = cut[:-1][np.diff(cut) > 0]
    found = np.empty((len(starts), COORDINATES), np.uint32)
    for i, (seed, factor) in enumerate(_SEEDS.T):
        found[:, i] = np.minimum.reduceat((keys ^ seed) * (factor | np.uint64(1)), starts) >> np.uint64(32)
    return found


def _describe(width: int):
    kinds = (("id", pa.int64()), ("n_shingles", pa.int64()), ("content", pa.binary()), ("listed", pa.list_(pa.int64())), ("signature", pa.binary()))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "text"):
            keys, cut = shingle_sets([t or "" for t in texts], width)
            full = np.diff(cut) > 0
            content, listed, signature = ([None] * len(texts) for _ in range(3))
            if full.any():
                sums = np.stack([span_hashes(keys, cut[:-1], cut[1:]), span_hashes(mix(keys + GOLDEN), cut[:-1], cut[1:])], axis=1)
                for row, own in zip(np.flatnonzero(full), signatures(keys, cut), strict=True):
                    content[row] = sums[row].tobytes()
                    # A list is known by the coordinate and its value; to count matches, a byte of each value is enough.
                    listed[row], signature[row] = np.arange(LISTED) << 32 | own[:LISTED], own.astype(np.uint8).tobytes()
            columns = [part.column("id"), pa.array(np.diff(cut)), content, listed, signature]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, kind) for c, (_, kind) in zip(columns, kinds, strict=True)], [name for name, _ in kinds])

    return describe


def _matrix(signatures: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(-1, COORDINATES)


def _agree(one: np.ndarray, other: np.ndarray, size: np.ndarray, other_size: np.ndarray, least: int) -> np.ndarray:
    """Whether documents agree in MATCHES coordinates and are of similar size."""
    return ((one == other).sum(1) >= MATCHES) & (100 * np.minimum(size, other_size) >= least * np.maximum(size, other_size))


def _agreeing(least: int):
    """Keeps the pairs whose signatures agree."""

    def agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = _agree(_matrix(batch.column("a_signature")), _matrix(batch.column("b_signature")), batch.column("a_size").to_numpy(), batch.column("b_size").to_numpy(), least)
            yield batch.select(["a", "b"]).filter(pa.array(kept))

    return agreeing


def connecting(component: np.ndarray, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all similar rows which are in different components so far, at most one for each row.

    ``similar`` says which of some rows are similar to a row. Every row that
    ends outside the largest component has been compared with all rows of other
    components, so that no link between two components is missed; the largest
    one's own rows need no turn.
    """
    label = np.unique(component, return_inverse=True)[1]
    size, waiting, links = np.bincount(label), np.ones(len(label), bool), []
    while len(turn := np.flatnonzero(waiting & (label != size.argmax()))):
        row = turn[0]
        waiting[row] = False
        others = np.flatnonzero(label != label[row])
        found = others[similar(row, others)]
        joined, first = np.unique(label[found], return_index=True)
        if len(joined):
            links += [(row, other) for other in found[first]]
            size[label[row]] += size[joined].sum()
            size[joined] = 0
            label[np.isin(label, joined)] = label[row]
    return links


def _tiles(rows: pa.Table) -> Iterator[pa.Table]:
    """The rows of each tile, known by ``key``, ``low`` and ``high``."""
    rows = rows.sort_by([("key", "ascending"), ("low", "ascending"), ("high", "ascending")])
    key, low, high = (rows.column(c).to_numpy() for c in ("key", "low", "high"))
    start = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])])
    for a, b in zip(start, np.r_[start[1:], len(key)], strict=True):
        yield rows.slice(a, b - a)


def _links(found: list[np.ndarray]) -> pa.Table:
    pairs = np.concatenate([np.zeros((0, 2), np.int64), *found])
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _gather(lists: pa.Table, least: int) -> pa.Table:
    """Links that connect the documents of each list whose signatures agree."""
    found = []
    for tile in _tiles(lists):
        ids, size, component = (tile.column(c).to_numpy() for c in ("id", "n_shingles", "component"))
        signature = _matrix(tile.column("signature"))
        links = connecting(component, lambda row, others: _agree(signature[others], signature[row], size[others], size[row], least))
        found += [ids[np.array(links)]] if links else []
    return _links(found)


def _compare(texts: pa.Table, width: int, least: int) -> pa.Table:
    """Links that connect the documents of each tile whose full sets are similar."""
    found = []
    for tile in _tiles(texts):
        ids, component = tile.column("id").to_numpy(), tile.column("component").to_numpy()
        parts = [shingle_sets([t or "" for t in part], width) for _, part in text_slices(tile.select(["text"]).to_batches(), "text")]
        size = np.concatenate([np.diff(cut) for _, cut in parts])
        cut = np.r_[0, np.cumsum(size)]
        # Shingles are numbered, and the documents that hold each stand one after the other.
        shingle = np.unique(np.concatenate([keys for keys, _ in parts]), return_inverse=True)[1]
        holders = np.repeat(np.arange(len(ids)), size)[np.argsort(shingle, kind="stable")]
        ends = np.cumsum(np.bincount(shingle))

        def similar(row: int, others: np.ndarray) -> np.ndarray:
            own = shingle[cut[row] : cut[row + 1]]
            met = np.concatenate([own[:0], *(holders[a:b] for a, b in zip(np.where(own > 0, ends[own - 1], 0), ends[own], strict=True))])
            common = np.bincount(met, minlength=len(ids))[others]
            return (common > 0) & (100 * common >= least * (size[row] + size[others] - common))

        links = connecting(component, similar)
        found += [ids[np.array(links)]] if links else []
    return _links(found)


def _linked(texts: DataFrame, clusters: DataFrame, width: int, least: int, buckets: int) -> DataFrame:
    """Links that connect the similar documents of each cluster, by their full sets.

    ``clusters`` has ``id``, ``cluster`` and ``n_shingles``. The blocks of a
    large cluster are compared one by one first. What that leaves outside the
    cluster's largest component then meets all of its blocks.
    """

    def compared(tiles: DataFrame) -> DataFrame:
        dealt = texts.join(tiles, "id").groupBy(F.pmod(F.xxhash64("key", "low", "high"), F.lit(buckets)))
        return dealt.applyInArrow(lambda t: _compare(t, width, least), "a bigint, b bigint")

    blocks = lambda shingles: F.ceil(shingles / BLOCK_SHINGLES)
    dealt = lambda n: F.pmod(F.xxhash64("id", F.lit(1)), n)
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("n"), blocks(F.sum("n_shingles")).alias("blocks"))
    members = clusters.join(sizes, "cluster").checkpoint()
    everywhere = F.pmod(F.xxhash64("id"), F.col("n")) < PIVOTS
    own = F.when(everywhere & (F.col("blocks") > 1), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array(dealt(F.col("blocks"))))
    links = compared(members.select("id", F.col("cluster").alias("key"), F.explode(own).alias("low"), F.lit(0).alias("high"), F.col("id").alias("component"))).checkpoint()
    large = members.where("blocks > 1")
    if large.isEmpty():
        return links

    joined = components(links)
    known = large.join(joined, large["id"] == joined["node"], "left").select("cluster", "id", "n_shingles", F.coalesce("component", "id").alias("component"))
    parts = known.groupBy("cluster", "component").agg(F.sum("n_shingles").alias("n"))
    parts = parts.groupBy("cluster").agg(F.max_by("component", F.struct("n", "component")).alias("main"), blocks(F.max("n")).alias("inner"), blocks(F.sum("n") - F.max("n")).alias("outer"))
    # The main component has the first blocks, the others have those after them; a tile is a pair of blocks, not both of the main one.
    inside, last = F.col("component") == F.col("main"), F.col("inner") + F.col("outer") - 1
    placed = known.join(parts.where("outer > 0"), "cluster").withColumn("block", F.when(inside, dealt(F.col("inner"))).otherwise(F.col("inner") + dealt(F.col("outer"))))
    placed = placed.withColumn("with", F.explode(F.sequence(F.when(inside, F.col("inner")).otherwise(F.lit(0).cast("long")), last)))
    rest = placed.select("id", F.col("cluster").alias("key"), F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "component")
    return links.unionAll(compared(rest))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE, least: int = LEAST) -> DataFrame:
    """Every document with ``n_shingles``, the size of its set, and ``component_id``, the smallest id it reaches over links.

    Words are separated by ASCII white space, and A to Z count as a to z. A
    document of fewer than ``width`` words has one shingle, the whole text; one
    without words, or with a null text, has none and no links. Rows without an
    id link with nothing and have no component. Repeated rows are copies of
    each other. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    described = texts.mapInArrow(_describe(width), "id bigint, n_shingles bigint, content binary, listed array<bigint>, signature binary").checkpoint()
    copies = described.where("content is not null and id is not null").groupBy("content").agg(F.min("id").alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("listed").alias("listed"), F.first("signature").alias("signature")).checkpoint()
    sets = copies.select(F.col("first").alias("id"), "n_shingles", "signature")
    buckets = described.rdd.getNumPartitions() * 4

    values = copies.select(F.col("first").alias("id"), F.explode("listed").alias("value"))
    long = values.groupBy("value").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    often = values.join(long, "value").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("met"))
    # Values that no other document has count as rarest, and need no list.
    rarest = F.slice("met", F.lit(1), F.greatest(F.lit(0), F.size("met") - (SHARED - 2)))
    lists = often.select("id", rarest.alias("all")).where(F.size("all") > 0).checkpoint().select("id", F.explode("all").alias("own"), "all")

    heads = lists.groupBy("own.value").agg(F.min("id").alias("a")).join(lists.select("own.value", "id"), "value").where("a < id")
    pairs = heads.groupBy("id", "a").count().groupBy("id").agg(F.max_by("a", F.struct("count", -F.col("a"))).alias("a")).select("a", F.col("id").alias("b"))
    side = lambda name: sets.select(F.col("id").alias(name), F.col("n_shingles").alias(f"{name}_size"), F.col("signature").alias(f"{name}_signature"))
    joined = components(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_agreeing(least), "a bigint, b bigint")).checkpoint()

    others = F.transform(F.filter("all", lambda v: v["value"] != F.col("own.value")), lambda v: F.xxhash64(F.least(v["value"], F.col("own.value")), F.greatest(v["value"], F.col("own.value"))))
    keyed = lists.select("id", F.explode(F.when(F.col("own.n") > LONG, others).otherwise(F.array("own.value"))).alias("key")).distinct()
    known = keyed.join(joined, keyed["id"] == joined["node"], "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    mixed = known.groupBy("key").agg(F.min("component").alias("one"), F.max("component").alias("other"), F.count("*").alias("n")).where("one < other")
    blocks = F.ceil(F.col("n") / LONG)
    tiles = known.join(mixed, "key").withColumn("block", F.pmod(F.xxhash64("id"), blocks)).withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    tiles = tiles.select("key", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "id", "component").join(sets, "id")
    gathered = tiles.groupBy(F.pmod(F.xxhash64("key", "low", "high"), F.lit(buckets))).applyInArrow(lambda t: _gather(t, least), "a bigint, b bigint")

    clusters = components(gathered.unionAll(joined.select("node", "component")))
    clusters = clusters.join(sets.groupBy("id").agg(F.sum("n_shingles").alias("n_shingles")), clusters["node"] == F.col("id")).select("id", F.col("component").alias("cluster"), "n_shingles")
    links = components(_linked(texts, clusters, width, least, buckets))
    classes = copies.join(links, copies["first"] == F.col("node"), "left").select("content", F.coalesce("component", "first").alias("component"))
    found = described.select("id", "n_shingles", "content").join(classes, "content", "left")
    return found.select(F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
