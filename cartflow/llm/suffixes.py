"""Byte passages that occur in earlier documents, found in sorted suffixes.

A suffix array of the whole corpus brings equal passages together, but no
machine holds it. Two equal windows of bytes have equal anchors (the smallest
hash of the short strings in them), so texts are cut where the anchor changes
and the pieces go to the bucket of their anchor; pieces whose anchor only one
document has stay behind. Each bucket builds the Burrows-Wheeler transform of
its collection of pieces. Neighbouring suffixes that share a whole window form
a group, and the smallest document id in the group owns the passage.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.bwt import build
from cartflow.llm.chunks import NO_ID, REPLY, deal, ids_of, joined_answers, key_bounds, mix, parcels, replies, sliding, span_hashes, total_of, totals, unpack, window_hashes

#: Bytes in a window: the shortest passage that counts as repeated.
WINDOW = 50
#: Bytes in an anchor. Longer ones are seldom shared by chance, shorter ones make fewer pieces.
ANCHOR = 24
#: Bytes of text in a chunk; each takes about 60 bytes of memory on the way.
CHUNK = 2 << 20
#: Collections of pieces for each bucket of anchors: a transform takes about 30 bytes of memory for each of a piece.
COLLECTIONS = 4


@dataclass(frozen=True)
class Pieces:
    """Texts cut into pieces whose windows share an anchor: each piece's anchor, text, first byte and number of windows."""

    data: np.ndarray
    values: np.ndarray
    limits: np.ndarray
    anchor: np.ndarray
    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray

    def only(self, chosen: np.ndarray) -> Pieces:
        return Pieces(self.data, self.values, self.limits, self.anchor[chosen], self.text[chosen], self.start[chosen], self.windows[chosen])


def cut_texts(texts: list[str], window: int, anchor: int) -> Pieces:
    encoded = [t.encode() for t in texts]
    data = np.frombuffer(b"\xff".join(encoded) + b"\xff", np.uint8)
    limits = np.r_[0, np.cumsum([len(e) + 1 for e in encoded])]
    values = mix(np.arange(1, 257, dtype=np.uint64))[data]
    reach = window - anchor + 1
    n = max(0, len(data) - window + 1)
    least = sliding(np.minimum, window_hashes(values, anchor), reach)[:n] if n else np.zeros(0, np.uint64)
    inside = np.zeros(n + 1, bool)
    for a, b in zip(limits.tolist(), limits[1:].tolist(), strict=False):
        inside[a : max(a, b - window)] = True
    inside = inside[:n]
    fresh = inside & np.r_[True, (least[1:] != least[:-1]) | ~inside[:-1]][:n]
    start = np.flatnonzero(fresh)
    end = np.flatnonzero(inside & np.r_[fresh[1:] | ~inside[1:], True][:n]) + 1
    # One anchor can return for ever ("aaaa"); a piece takes no more windows than one place of an anchor can serve.
    parts = (end - start + reach - 1) // reach
    first = np.repeat(start, parts) + (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * reach
    # The smallest hashes are all small; mixed again, they spread evenly over buckets.
    return Pieces(data, values, limits, mix(least[first]), np.searchsorted(limits, first, side="right") - 1, first, np.minimum(np.repeat(end, parts) - first, reach))


def _owned_earlier(data: np.ndarray, lengths: np.ndarray, anchors: np.ndarray, content: np.ndarray, ids: np.ndarray, window: int) -> np.ndarray:
    """For each piece, bit by bit, whether a piece of an earlier document has its window.

    Pieces of equal ``content`` count once, and where an anchor has no other
    content, all windows of its pieces belong to the same document.
    """
    _, first, which = np.unique(content, return_index=True, return_inverse=True)
    owner = np.full(len(first), NO_ID)
    np.minimum.at(owner, which, ids)
    found = np.where(owner[which] < ids, ~np.uint64(0), np.uint64(0))
    _, group, count = np.unique(anchors[first], return_inverse=True, return_counts=True)
    several = count[group] > 1
    if several.any():
        mixed = np.flatnonzero(several[which])
        ends = np.cumsum(lengths, dtype=np.int64)[first[several]]
        place = np.cumsum(several) - 1
        found[mixed] = _compare(data, ends - lengths[first[several]], ends, owner[several], place[which[mixed]], ids[mixed], window)
    return found


def _compare(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray, which: np.ndarray, ids: np.ndarray, window: int) -> np.ndarray:
    """The same by sorted suffixes: ``which`` says for each of ``ids`` what string ``data[start:end]`` it has, ``owner`` the smallest id of each string."""
    data = data + np.uint8(1)  # UTF-8 never uses the byte 255
    bwt = build(data, starts, ends, window)
    ranks, place = bwt.ranks(), np.arange(len(starts))
    owners, at = np.full(len(ranks), NO_ID), []
    size = ends - starts
    for length in range(1, int(size.max()) + 1):
        own = np.flatnonzero(size >= length)
        place[own] = ranks[place[own]]
        if length >= window:
            owners[place[own]] = owner[own]
            at.append((own, length, place[own]))
    group = np.cumsum(bwt.common < window) - 1
    least = np.minimum.reduceat(owners, np.flatnonzero(bwt.common < window))
    found = np.zeros(len(ids), np.uint64)
    earliest = np.empty(len(starts), np.int64)
    for own, length, places in at:
        earliest[:] = NO_ID
        earliest[own] = least[group[places]]
        found |= (earliest[which] < ids).astype(np.uint64) << np.maximum(size[which] - length, 0).astype(np.uint64)
    return found


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """Documents without the bytes of passages that earlier documents have.

    Texts are taken as UTF-8. A byte goes if it lies in ``window`` bytes that
    also occur in a document with a smaller id; passages are judged on the
    input, not on what is left of it. Returns ``id_col``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (the remaining
    bytes; a cut can fall inside a character).

    A null text counts as empty. Rows without an id come after all others;
    rows that share an id do not precede each other. Other columns are not read.
    """
    if window - anchor + 1 > 64 or window > 254:
        raise ValueError("a window may hold 254 bytes and 63 more than an anchor at most")
    corpus = deal(docs, id_col, text_col, CHUNK)
    buckets, collections = corpus.buckets, COLLECTIONS * corpus.buckets

    def anchors(table: pa.Table) -> np.ndarray:
        """Each document's distinct anchors."""
        pieces = cut_texts(table.column("text").to_pylist(), window, anchor)
        order = np.lexsort((pieces.text, pieces.anchor))
        keys, text = pieces.anchor[order], pieces.text[order]
        return keys[np.r_[True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])][: len(keys)]]

    def candidates(table: pa.Table, answers: pa.Table) -> tuple[Pieces, np.ndarray, np.ndarray, np.ndarray]:
        """Pieces whose anchor several documents have, by anchor, content and document; their content's hashes, their ids, and where new content begins."""
        pieces = cut_texts(table.column("text").to_pylist(), window, anchor)
        pieces = pieces.only(total_of(pieces.anchor, answers, buckets) > 1)
        content = span_hashes(pieces.values, pieces.start, pieces.start + pieces.windows + window - 1)
        ids = ids_of(table)[pieces.text]
        order = np.lexsort((ids, content, pieces.anchor))
        content = content[order]
        return pieces.only(order), content, ids[order], np.r_[True, content[1:] != content[:-1]][: len(content)]

    def send(table: pa.Table, answers: pa.Table) -> pa.Table:
        pieces, content, ids, new = candidates(table, answers)
        pieces, content, ids = pieces.only(new), content[new], ids[new]
        lengths = pieces.windows + window - 1
        ends = np.cumsum(lengths)
        data = pieces.data[np.repeat(pieces.start - ends + lengths, lengths) + np.arange(lengths.sum())]
        cut = key_bounds(pieces.anchor, collections)
        sent = parcels(table, np.arange(collections), cut, lengths=lengths.astype(np.uint8), anchors=pieces.anchor.astype(np.uint32), content=content, ids=ids)
        return sent.append_column("data", parcels(table, np.arange(collections), np.r_[0, ends][cut], data=data).column("data"))

    def compare(table: pa.Table) -> pa.Table:
        lengths, cut = unpack(table.column("lengths"), np.uint8)
        columns = (("data", np.uint8), ("anchors", np.uint32), ("content", np.uint64), ("ids", np.int64))
        data, anchors, content, ids = (unpack(table.column(name), kind)[0] for name, kind in columns)
        return replies(table, _owned_earlier(data, lengths, anchors, content, ids, window), cut)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        is_total = answers.column("is_total")
        pieces, _, ids, new = candidates(table, answers.filter(is_total))
        edges = np.zeros(len(pieces.data) + 1, np.int32)
        if len(ids):
            group = np.cumsum(new) - 1
            repeated = joined_answers(answers.filter(pc.invert(is_total)), np.uint64)[group]
            repeated = np.where(ids > ids[new][group], ~np.uint64(0), repeated)
            for k in range(int(pieces.windows.max())):
                at = pieces.start[(pieces.windows > k) & (repeated >> np.uint64(k) & np.uint64(1) > 0)] + k
                edges[at] += 1
                edges[at + window] -= 1
        gone = np.cumsum(edges[:-1]) > 0
        begins = gone & ~np.r_[False, gone[:-1]]
        removed, spans = (np.diff(np.r_[0, np.cumsum(x)][pieces.limits]) for x in (gone, begins))
        kept = [pieces.data[a : b - 1][~gone[a : b - 1]].tobytes() for a, b in zip(pieces.limits, pieces.limits[1:], strict=False)]
        return pa.table({"id": table.column("id"), "n_bytes": pa.array(np.diff(pieces.limits) - 1, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary())})

    counted = totals(corpus, anchors)
    compared = corpus.with_answers(counted, send, "bucket int, chunk int, lengths binary, anchors binary, content binary, ids binary, data binary").groupBy("bucket").applyInArrow(compare, REPLY)
    answers = counted.withColumn("is_total", F.lit(True)).unionAll(compared.withColumn("is_total", F.lit(False)))
    return corpus.with_answers(answers, remove, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary").withColumnRenamed("id", id_col)
