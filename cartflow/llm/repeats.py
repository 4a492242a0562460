"""Passages of words that occur before in the corpus, found by seed and extend.

Every window of consecutive words has an anchor: the smallest hash among the
short word groups in it (winnowing). Equal windows have equal anchors, so
chunks of documents are first joined on the few anchors alone. Around anchors
that occur more than once, the match is extended to both sides window by
window; the earliest document that has a window keeps it. Windows that overlap
merge into maximal repeats, which are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.chunks import REPLY, deal, ids_of, joined_answers, key_bounds, mix, parcels, replies, shorten, sliding, total_of, totals, unpack, window_hashes
from cartflow.llm.words import Words, split_words

#: Words in a window: the shortest passage that counts as a repeat.
WINDOW = 20
#: Words in an anchor.
ANCHOR = 8


def _anchors(words: Words, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of every window that lies within one text (others get 0), and the anchors at all places where one is chosen."""
    inside = words.within(window)
    if not inside.any():
        return np.zeros(len(inside), np.uint64), np.zeros(0, np.uint64)
    groups = window_hashes(words.hashes, anchor) | np.uint64(1)
    reach = window - anchor + 1
    chosen = np.where(inside, sliding(np.minimum, groups, reach), np.uint64(0))
    padded = np.r_[np.zeros(reach - 1, np.uint64), chosen, np.zeros(reach - 1, np.uint64)]
    # The smallest hashes are all small; mixed again, they spread evenly over buckets. Zero stays zero.
    return mix(chosen), mix(groups[sliding(np.maximum, padded, reach) == groups])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """Documents without the words of passages that occur earlier.

    A word goes if it lies in ``window`` consecutive words whose sequence also
    starts earlier: in a document with a smaller id, or further up in the same
    one. Sequences are judged on the input, not on what is left of it. Returns
    ``id_col``, ``n_words``, ``n_removed`` and ``kept`` (the remaining words,
    joined by one space).

    A null or empty text has no words. Rows without an id come after all
    others; rows that share an id do not precede each other, so repeated rows
    get equal results. Other columns are not read.
    """
    corpus = deal(docs, id_col, text_col)
    buckets = corpus.buckets

    def candidates(table: pa.Table, answers: pa.Table) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
        """The words of a chunk, the starts of windows around repeated anchors, sorted by content, then by document and place, their hashes and ids."""
        words = split_words(table.column("text").to_pylist())
        chosen, placed = _anchors(words, window, anchor)
        at = np.flatnonzero(chosen)
        if len(at):
            seen, first = np.unique(shorten(placed, buckets), return_index=True)
            total = total_of(placed, answers, buckets)[first]
            at = at[total[np.searchsorted(seen, shorten(chosen[at], buckets))] > 1]
        keys = window_hashes(words.hashes, window)[at]
        ids = ids_of(table)[words.text[at]]
        order = np.lexsort((at, ids, keys))
        return words, at[order], keys[order], ids[order]

    def extend(table: pa.Table, answers: pa.Table) -> pa.Table:
        _, _, keys, ids = candidates(table, answers)
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
        keys, ids = keys[first], ids[first]
        return parcels(table, np.arange(buckets), key_bounds(keys, buckets), keys=keys, ids=ids)

    def earliest(table: pa.Table) -> pa.Table:
        """For each chunk's windows, whether another chunk has them in an earlier document."""
        keys, cut = unpack(table.column("keys"), np.uint64)
        ids, _ = unpack(table.column("ids"), np.int64)
        order = np.argsort(keys, kind="stable")
        start = np.flatnonzero(np.r_[True, keys[order][1:] != keys[order][:-1]])
        least = np.empty_like(ids)
        least[order] = np.repeat(np.minimum.reduceat(ids[order], start), np.diff(np.r_[start, len(ids)]))
        return replies(table, least < ids, cut)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        is_seed = answers.column("is_seed")
        words, at, keys, ids = candidates(table, answers.filter(is_seed))
        gone = np.zeros(len(words.starts) + 1, np.int64)
        if len(at):
            new = np.r_[True, keys[1:] != keys[:-1]]
            group = np.cumsum(new) - 1
            earlier = joined_answers(answers.filter(pc.invert(is_seed)), np.bool_)[group]
            same_text = np.r_[False, (words.text[at][1:] == words.text[at][:-1]) & ~new[1:]]
            hit = at[earlier | (ids > ids[new][group]) | same_text]
            np.add.at(gone, hit, 1)
            np.subtract.at(gone, hit + window, 1)
        kept = np.cumsum(gone[:-1]) == 0
        cut = np.searchsorted(words.text, np.arange(table.num_rows + 1))
        left = np.diff(np.r_[0, np.cumsum(kept)][cut])
        return pa.table({"id": table.column("id"), "n_words": pa.array(np.diff(cut), pa.int64()), "n_removed": pa.array(np.diff(cut) - left, pa.int64()), "kept": pa.array(words.join(kept, cut), pa.string())})

    seeds = totals(corpus, lambda table: _anchors(split_words(table.column("text").to_pylist()), window, anchor)[1])
    extended = corpus.with_answers(seeds, extend, "bucket int, chunk int, keys binary, ids binary").groupBy("bucket").applyInArrow(earliest, REPLY)
    answers = seeds.withColumn("is_seed", F.lit(True)).unionAll(extended.withColumn("is_seed", F.lit(False)))
    return corpus.with_answers(answers, remove, "id bigint, n_words bigint, n_removed bigint, kept string").withColumnRenamed("id", id_col)
