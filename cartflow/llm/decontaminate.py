"""Benchmark items that leaked into documents, with a few edits allowed.

An item that occurs with at most k edits, cut into k + 1 pieces, has one piece
that occurs unchanged. One automaton finds all pieces of all items in a single
pass over a text; around each hit, Myers' bit-parallel algorithm computes the
edit distance of the whole item. Letter case, punctuation and white space are
taken out of both sides first, so that reformatting is no edit. An item begins
and ends where words do: "art" does not occur in "part".
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.batches import text_slices

#: Edits allowed for each normalised character of an item.
ERROR_RATE = 0.05
#: Normalised characters of items in one automaton; a larger benchmark is searched in several passes.
PASS_CHARS = 4_000_000
BETWEEN_WORDS = re.compile(r"[\W_]+")


def normalise(text: str | None) -> str:
    """Lower case, with one space for whatever stands between words."""
    return BETWEEN_WORDS.sub(" ", (text or "").lower()).strip()


def best_match(item: str, text: str, budget: int) -> tuple[int, int] | None:
    """Least edit distance of ``item`` to a part of ``text`` and the first end of such a part; None beyond ``budget``.

    Myers' algorithm: a column of the distance table is two bit vectors (where
    it goes up and down), so one text character costs a few integer operations.
    """
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    every, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance = every, 0, len(item)
    best = (distance, 0)
    for end, c in enumerate(text, 1):
        same = where.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rises, falls = down | ~(diagonal | up) & every, up & diagonal
        distance += bool(rises & top) - bool(falls & top)
        rises, falls = rises << 1 & every, falls << 1 & every
        up, down = falls | ~(diagonal | rises) & every, rises & diagonal
        best = min(best, (distance, end))
    return best if best[0] <= budget else None


class Matcher:
    """The pieces of a set of items, for use in a task."""

    def __init__(self, items: list[tuple[int | None, str]], error_rate: float):
        self.ids = [item for item, _ in items]
        self.items = [(f" {text} ", int(len(text) * error_rate)) for _, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for i, (text, budget) in enumerate(self.items):
            cuts = [len(text) * k // (budget + 1) for k in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                pieces.setdefault(text[start:end], []).append((i, end))
        self.automaton = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.automaton.add_word(piece, owners)
        self.automaton.make_automaton()

    def match(self, text: str) -> dict[int, int]:
        """Edit distance of each item that occurs in a normalised text, by its position in the list."""
        text = f" {text} "
        around: dict[int, list[int]] = {}
        for end, owners in self.automaton.iter(text):
            for item, offset in owners:
                around.setdefault(item, []).append(end + 1 - offset)
        found = {}
        for item, starts in around.items():
            wanted, budget = self.items[item]
            if wanted in text:
                found[item] = 0
                continue
            starts.sort()
            first = last = starts[0]
            spans = []
            for start in starts[1:]:  # hits near each other share one verification
                if start - last > len(wanted):
                    spans.append((first, last))
                    first = start
                last = start
            spans.append((first, last))
            distances = [best_match(wanted, text[max(0, a - budget) : b + len(wanted) + budget], budget) for a, b in spans]
            if any(distances):
                found[item] = min(d[0] for d in distances if d)
        return found


@lru_cache(1)
def _matcher(items: Broadcast, error_rate: float) -> Matcher | None:
    """The matcher for a lot of items, built once in each worker."""
    return Matcher(items.value, error_rate) if items.value else None


def _passes(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[int | None, str]]]:
    """The items in lots of bounded size, each small enough to send to all executors."""
    lot, size = [], 0
    for item, text in benchmark.select(item_col, text_col).toLocalIterator():
        text = normalise(text)
        if text:
            if lot and size + len(text) > PASS_CHARS:
                yield lot
                lot, size = [], 0
            lot.append((item, text))
            size += len(text)
    yield lot


def find_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that occurs in it: ``id_col``, ``item_col``, ``distance`` (edits, the least of its occurrences).

    An item of n normalised characters may differ by ``error_rate`` x n edits,
    so short ones (under 20 characters by default) have to occur unchanged. An
    item of one common word is in every document that uses the word: leave such
    items out of the benchmark.
    Null and empty texts match nothing, on either side, and an empty benchmark
    gives no rows. Repeated documents and items give their rows again. Every
    item is searched for, also if it has no id or shares one with others.
    Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, item bigint, distance int"
    found = None
    for lot in _passes(benchmark, item_col, item_text_col):
        items = docs.sparkSession.sparkContext.broadcast(lot)

        def search(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            matcher = _matcher(items, error_rate)
            for part, texts in text_slices(batches, "text"):
                hits = [(row, matcher.ids[item], distance) for row, text in enumerate(texts if matcher else []) if text for item, distance in matcher.match(normalise(text)).items()]
                where, which, distances = zip(*hits, strict=True) if hits else ((), (), ())
                yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(where, pa.int64())), pa.array(which, pa.int64()), pa.array(distances, pa.int32())], ["id", "item", "distance"])

        more = rows.mapInArrow(search, schema)
        found = more if found is None else found.unionAll(more)
    return found.toDF(id_col, item_col, "distance")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` without those in which a benchmark item occurs; all columns stay, and so do rows with a null text."""
    for lot in _passes(benchmark, item_col, item_text_col):
        items = docs.sparkSession.sparkContext.broadcast(lot)

        def keep(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            matcher = _matcher(items, error_rate)
            for part, texts in text_slices(batches, text_col):
                yield part.filter(pa.array([not (matcher and text and matcher.match(normalise(text))) for text in texts]))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
