"""Languages of documents as mixtures.

Each language is a table of letter-trigram probabilities. A word's likelihood
in a language is the product over its trigrams; a document's words are drawn
from a mixture of languages, whose proportions expectation-maximisation
estimates. Sets of languages of growing size are compared by likelihood less a
penalty for each further language (half the logarithm of the number of words),
and the largest proportion within the best set names the document's language.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.batches import text_slices

#: Trigrams are counted in so many cells; a model has one row of cells for each language.
CELLS = 1 << 16
ITERATIONS = 6
UNDETERMINED = "und"
#: Texts are worked on in slices of this size: a character takes about 60 bytes on the way.
SLICE = 1 << 20


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def word_trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells of all trigrams of all words in lower case, the words' first trigrams, and for each word its text.

    A word is a run of letters with a border on each side, so a word of n letters has n trigrams.
    """
    lowered = [(t or "").lower() for t in texts]
    joined = "\n\n".join(["", *lowered, ""])
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, 0).astype(np.uint32)
    at = np.flatnonzero(letter)
    before, after = codes[at - 1], codes[at + 1]
    mixed = (before * np.uint32(0x9E3779B1) ^ codes[at]) * np.uint32(0x85EBCA6B) ^ after
    mixed = (mixed ^ mixed >> 15) * np.uint32(0xC2B2AE35)
    first = np.flatnonzero(before == 0)
    text = np.searchsorted(np.cumsum([2 + len(t) for t in lowered]), at[first], side="right")
    return (mixed >> 16).astype(np.int64), first, text


def _penalty(languages: int, words: np.ndarray) -> np.ndarray:
    return (languages - 1) * (0.5 * np.log(words + 1) + 2)


def _settle(words: np.ndarray, sizes: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation from the proportions ``share``, in which zeros stay zero: the new proportions and their log-likelihood.

    ``words`` has a row of log-likelihoods for each word and ``sizes`` the number of words of each text.
    """
    likely, row = np.exp(np.maximum(words, -60)), np.repeat(np.arange(len(sizes)), sizes)
    starts = np.cumsum(sizes) - sizes
    for _ in range(ITERATIONS):
        joint = likely * share[row]
        joint /= np.maximum(joint.sum(1, keepdims=True), 1e-30)
        share = np.add.reduceat(joint, starts, axis=0) / sizes[:, None].astype(np.float32)
    return share, np.add.reduceat(np.log(np.maximum((likely * share[row]).sum(1), 1e-30)), starts, dtype=np.float64)


class Languages:
    """Trigram log-probabilities of each language."""

    def __init__(self, names: list[str], counts: np.ndarray):
        self.names = names
        self.table = np.log((counts + 0.5) / (counts.sum(1, keepdims=True) + 0.5 * CELLS)).T.astype(np.float32).copy()

    def identify(self, texts: list[str | None]) -> tuple[list[str], list[float], list[dict[str, float]]]:
        """For each text its main language, that language's share of the words, and all languages of the chosen set with their shares."""
        undecided = [UNDETERMINED] * len(texts), [0.0] * len(texts), [{} for _ in texts]
        cells, first, of = word_trigrams(texts)
        if not len(first) or not self.names:
            return undecided
        words = np.add.reduceat(self.table[cells], first, axis=0)
        words -= words.max(1, keepdims=True)
        starts = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
        sizes = np.diff(np.r_[starts, len(of)])
        every = np.full((len(starts), len(self.names)), 1 / len(self.names), np.float32)
        mixed, bound = _settle(words, sizes, every)
        single = np.add.reduceat(words, starts, axis=0, dtype=np.float64)
        shares = (np.arange(len(self.names)) == single.argmax(1)[:, None]).astype(np.float32)
        best = single.max(1)
        # No set fits better than all languages together, so most texts are settled without trying more sets.
        open_ = np.flatnonzero(bound - _penalty(2, sizes) > best)
        if len(open_):
            words, sizes = words[np.repeat(np.isin(np.arange(len(starts)), open_), sizes)], sizes[open_]
            rank = np.argsort(np.argsort(-mixed[open_], axis=1, kind="stable"), axis=1)
            for size in range(2, len(self.names) + 1):
                some = np.where(rank < size, np.maximum(mixed[open_], 1e-6), 0)
                share, fit = _settle(words, sizes, some / some.sum(1, keepdims=True))
                better = fit - _penalty(size, sizes) > best[open_]
                best[open_[better]] = (fit - _penalty(size, sizes))[better]
                shares[open_[better]] = share[better]
        names, scores, sets = undecided
        for text, share in zip(of[starts].tolist(), shares, strict=True):
            main = int(share.argmax())
            names[text], scores[text] = self.names[main], float(min(1.0, share[main]))
            sets[text] = {name: float(s) for name, s in zip(self.names, share, strict=True) if s > 0}
        return names, scores, sets


def learn(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Languages:
    """Counts the trigrams of every labelled text. Rows whose label is null teach nothing.

    The driver gets one count for each language and used cell, however many texts there are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for part, texts in text_slices(batches, "text", SLICE):
            cells, first, of = word_trigrams(texts)
            langs, index = np.unique(np.array(part.column("lang").to_pylist(), object).astype(str), return_inverse=True)
            per_word = np.diff(np.r_[first, len(cells)]) if len(first) else first
            key = np.repeat(index[of], per_word) * CELLS + cells
            for lang, counts in zip(langs.tolist(), np.bincount(key, minlength=len(langs) * CELLS).reshape(-1, CELLS), strict=True):
                totals[lang] = totals.get(lang, 0) + counts
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(counts[used], pa.int64())], ["lang", "cell", "n"])

    rows = labelled.where(F.col(lang_col).isNotNull()).select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    found = rows.mapInArrow(count, "lang string, cell int, n bigint").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(found["lang"].unique())
    counts = np.zeros((len(names), CELLS))
    counts[np.searchsorted(names, found["lang"]) if len(found) else [], found["cell"]] = found["n"]
    return Languages(names, counts)


def identify_languages(docs: DataFrame, languages: Languages, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's main language, its score and its mixture: ``id_col``, ``lang_pred``, ``score``, ``languages`` (map from language to share).

    A null text, or one without letters, is ``und`` with score 0 and an empty
    map. Repeated rows give repeated results; other columns are not read.
    """
    model = docs.sparkSession.sparkContext.broadcast(languages)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "text", SLICE):
            names, scores, sets = model.value.identify(texts)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array([list(s.items()) for s in sets], pa.map_(pa.string(), pa.float64()))], ["id", "lang_pred", "score", "languages"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(identify, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double, languages map<string,double>").withColumnRenamed("id", id_col)


def keep_identified(docs: DataFrame, languages: Languages, least_share: float = 0.5, text_col: str = "text") -> DataFrame:
    """``docs`` with a main language that has at least ``least_share`` of the words; the rest has no letters or no main language.

    If ``languages`` is empty, since no text had a label, every document with letters stays.
    """
    model = docs.sparkSession.sparkContext.broadcast(languages)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, text_col, SLICE):
            if not model.value.names:
                yield part.filter(pa.array([any(map(str.isalpha, text or "")) for text in texts]))
                continue
            names, scores, _ = model.value.identify(texts)
            yield part.filter(pa.array([name != UNDETERMINED and score >= least_share for name, score in zip(names, scores, strict=True)]))

    return docs.mapInArrow(keep, docs.schema)
