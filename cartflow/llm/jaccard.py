"""Documents that share most of their word shingles, joined exactly.

A document's set is its distinct five-word shingles. Most documents drop out
at once: a shingle that no other document has is in no intersection, so one
with too many of those has no partner. The others are joined on the rarest
shingles of each set, a few of which any two similar sets share.

The sets that share such a shingle are laid out in tiles by bands of size,
since sets of very different sizes cannot be similar. Within a tile, hashed
bitmaps are compared first: the bits in which two differ bound the
intersection from above. Only pairs within the bound are intersected exactly.

Groups of copies would fill tiles with pairs. Equal sets are therefore merged
beforehand, and each set is first compared with the one it most often meets at
the head of a tile; sets known to be connected need no further comparison.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.chunks import GOLDEN, deal, mix, span_hashes, total_of, totals, window_hashes
from cartflow.llm.components import components
from cartflow.llm.words import split_words

#: Words in a shingle.
SHINGLE = 5
#: Two sets are linked when their intersection has this share of their union, in hundredths.
LEAST = 75
#: Bits of a signature.
BITS = 1024
#: Sets in a tile; a larger group is laid out in several.
TILE = 2048


def shingle_sets(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, by text and value, and where each text's begin (and the last one's end)."""
    words = split_words(texts, lower=True)
    inside = words.within(width)
    cut = np.searchsorted(words.text, np.arange(len(texts) + 1))
    short = np.flatnonzero((np.diff(cut) > 0) & (np.diff(cut) < width))
    keys = np.r_[window_hashes(words.hashes, width)[inside], span_hashes(words.hashes, cut[short], cut[short + 1]) if len(short) else np.zeros(0, np.uint64)]
    text = np.r_[words.text[: len(inside)][inside], short]
    order = np.lexsort((keys, text))
    keys, text = keys[order], text[order]
    new = np.r_[True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])][: len(keys)]
    return keys[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _signature(keys: np.ndarray) -> bytes:
    bits = np.zeros(BITS, bool)
    bits[(keys % BITS).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def _meeting_pairs(tiles: pa.Table, least: int) -> pa.Table:
    """Pairs of sets in different components whose signatures allow a link, tile by tile."""
    tiles = tiles.sort_by([("token", "ascending"), ("band", "ascending"), ("low", "ascending"), ("high", "ascending")])
    column = lambda name: tiles.column(name).to_numpy()
    token, band, low, high, block, own, size, shared, ids, component = map(column, ("token", "band", "low", "high", "block", "own_band", "n_shingles", "n_shared", "id", "component"))
    bits = np.frombuffer(b"".join(tiles.column("signature").to_pylist()), np.uint64).reshape(-1, BITS // 64)
    start = np.flatnonzero(np.r_[True, (token[1:] != token[:-1]) | (band[1:] != band[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])])
    found = []
    for a, b in zip(start, np.r_[start[1:], len(token)], strict=True):
        for i in range(a, b - 1):
            j = np.arange(i + 1, b)
            j = j[(component[j] != component[i]) & (np.maximum(own[j], own[i]) == band[i]) & ((low[i] == high[i]) | (block[j] != block[i]))]
            most = (shared[i] + shared[j] - np.bitwise_count(bits[j] ^ bits[i]).sum(1, dtype=np.int64)) // 2
            j = j[100 * most >= least * (size[i] + size[j] - most)]
            found.append(np.stack([np.full(len(j), ids[i]), ids[j]]))
    pairs = np.unique(np.sort(np.concatenate(found, axis=1), axis=0), axis=1) if found else np.zeros((2, 0), np.int64)
    return pa.table({"a": pa.array(pairs[0], pa.int64()), "b": pa.array(pairs[1], pa.int64())})


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE, least: int = LEAST) -> DataFrame:
    """Every document with ``n_shingles``, the size of its set, and ``component_id``, the smallest id it reaches over links.

    Words are separated by ASCII white space, and A to Z count as a to z. A
    document of fewer than ``width`` words has one shingle, the whole text; one
    without words, or with a null text, has none and no links. Rows without an
    id link with nothing and have no component. Repeated rows are copies of
    each other. Other columns are not read.
    """
    corpus = deal(docs, id_col, text_col)
    buckets = corpus.buckets
    need = lambda size: -(-size * least // 100)

    def describe(table: pa.Table, answers: pa.Table) -> pa.Table:
        keys, cut = shingle_sets(table.column("text").to_pylist(), width)
        total = total_of(keys, answers, buckets)
        ids, rows, seen = table.column("id").to_pylist(), [], set()
        sets = np.stack([span_hashes(keys, cut[:-1], cut[1:]), span_hashes(mix(keys + GOLDEN), cut[:-1], cut[1:])], axis=1) if len(keys) else None
        for row in sorted(range(table.num_rows), key=lambda r: (ids[r] is None, ids[r])):
            own, often = keys[cut[row] : cut[row + 1]], total[cut[row] : cut[row + 1]]
            size, common = len(own), own[often > 1]
            out = {"id": ids[row], "n_shingles": size}
            if size and ids[row] is not None and len(common) >= need(size):
                out["content"] = sets[row].tobytes()
                if out["content"] not in seen:  # one of the chunk's equal sets speaks for all
                    seen.add(out["content"])
                    tokens = common[np.lexsort((common, often[often > 1]))]
                    out |= {"tokens": tokens.view(np.int64), "n_rare": len(common) - need(size) + 1, "signature": _signature(common)}
            rows.append(out)
        kinds = (("id", pa.int64()), ("n_shingles", pa.int64()), ("content", pa.binary()), ("tokens", pa.list_(pa.int64())), ("n_rare", pa.int32()), ("signature", pa.binary()))
        return pa.Table.from_pylist(rows, pa.schema(kinds))

    counted = totals(corpus, lambda table: shingle_sets(table.column("text").to_pylist(), width)[0])
    described = corpus.with_answers(counted, describe, "id bigint, n_shingles bigint, content binary, tokens array<bigint>, n_rare int, signature binary").checkpoint()
    copies = described.where("content is not null").groupBy("content").agg(F.min("id").alias("first"))
    sets = described.where("tokens is not null").join(copies, "content").where("id = first")
    sets = sets.select("id", "n_shingles", "tokens", "n_rare", "signature", F.size("tokens").cast("long").alias("n_shared")).checkpoint()

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs whose sets are similar, by exact intersection."""
        side = lambda name: sets.select(F.col("id").alias(name), F.col("tokens").alias(f"{name}_tokens"), F.col("n_shingles").alias(f"{name}_size"))
        both = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("common", F.size(F.array_intersect("a_tokens", "b_tokens")))
        return both.where(F.col("common") * 100 >= least * (F.col("a_size") + F.col("b_size") - F.col("common"))).select("a", "b")

    # Sizes of linked sets differ by less than the base, so their bands are equal or next to each other.
    band = F.floor(F.log("n_shingles") / math.log(100 / least + 0.01)).cast("int")
    postings = sets.select("id", "n_shingles", band.alias("own_band"), F.explode(F.slice("tokens", 1, F.col("n_rare"))).alias("token"))
    heads = postings.groupBy("token").agg(F.min("id").alias("a")).join(postings, "token").where("a < id")
    pairs = heads.groupBy("id", "a").count().groupBy("id").agg(F.max_by("a", "count").alias("a")).select("a", F.col("id").alias("b"))
    joined = components(linked(pairs)).checkpoint()

    known = postings.join(joined, postings["id"] == joined["node"], "left").select("token", "id", "own_band", F.coalesce("component", "id").alias("component"), F.explode(F.array(F.col("own_band"), F.col("own_band") + 1)).alias("band"))
    tiles = known.groupBy("token", "band").agg(F.min("component").alias("one"), F.max("component").alias("other"), F.count("*").alias("n")).where("one < other")
    blocks = F.ceil(F.col("n") / TILE)
    laid = known.join(tiles, ["token", "band"]).withColumn("block", F.pmod(F.xxhash64("id"), blocks)).withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    laid = laid.select("token", "band", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "block", "own_band", "id", "component")
    laid = laid.join(sets.select("id", "n_shingles", "n_shared", "signature"), "id").withColumn("bucket", F.pmod(F.xxhash64("token", "band", "low", "high"), F.lit(4 * buckets)))
    meeting = laid.groupBy("bucket").applyInArrow(lambda tile: _meeting_pairs(tile, least), "a bigint, b bigint").distinct()
    links = linked(meeting).unionAll(joined.select(F.col("node"), F.col("component")))
    classes = copies.join(components(links), copies["first"] == F.col("node"), "left").select("content", F.coalesce("component", "first").alias("component"))
    return described.select("id", "n_shingles", "content").join(classes, "content", "left").select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
