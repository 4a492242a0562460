"""Byte-pair encoding by dynamic programming over prefixes.

A byte-pair encoding has one property that makes it linear: the last token of
the encoding of every prefix is unique, and it is the one vocabulary entry
ending there that may follow the last token of the shorter prefix. So one
pass of a suffix automaton over a word offers the entries ending at each
position, a test on the pair of neighbours picks the right one, and
back-pointers give the ids. No merge loop runs over a text, and a word of a
million letters costs a million steps.

Two neighbours are compatible when no merge would have joined symbols across
their border before both were complete.
"""

from __future__ import annotations

import hashlib
import json
import math
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.batches import text_slices

#: Added to the last character of a word, so that entries that close a word are strings of their own.
WORD_END = 0x1000
#: Words and pairs of tokens that a worker remembers. Frequent ones come early, so a full memory keeps what it has.
REMEMBERED = 200_000
#: Longer words are encoded each time.
LONGEST_REMEMBERED = 64
#: Python's split() takes these for white space, the tokenizer doesn't.
SEPARATORS = regex.compile("[\x1c-\x1f]")


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: printable bytes for themselves, the rest from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """A tokenizer file: its entries, the merge that makes each, and the text rules before them."""

    def __init__(self, file: str):
        spec = json.loads(file)
        model = spec["model"]
        if model["type"] != "BPE" or spec.get("decoder") is not None:
            raise ValueError("only BPE files without a decoder are supported")
        self.names = {i: name for name, i in model["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.words = regex.compile(next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"))
        self.suffix = model.get("end_of_word_suffix") or ""
        self.ids = {self._symbols(name): i for name, i in model["vocab"].items()}
        self.length = {i: len(s) for s, i in self.ids.items()}
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.born = dict.fromkeys(self.length, -1)
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b, whole = model["vocab"][left], model["vocab"][right], model["vocab"][left + right]
            self.merges[a, b] = rank
            if whole not in self.parts:
                self.parts[whole], self.born[whole] = (a, b), rank

    def _symbols(self, name: str, characters: dict[str, int] = _byte_characters()) -> str:
        closes = bool(self.suffix) and name.endswith(self.suffix)
        text = "".join(chr(characters[c]) for c in (name[: -len(self.suffix)] if closes else name))
        return text[:-1] + chr(ord(text[-1]) + WORD_END) if closes else text

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stood at one edge of ``token`` while it was built, each with the rank of the merge that took it in."""
        found, taken = [], math.inf
        while True:
            found.append((token, taken))
            if token not in self.parts:
                return found
            token, taken = self.parts[token][side], self.born[token]


class PrefixEncoder(dict):
    """Encodes texts; as a dictionary, it has the ids of the strings between white space."""

    def __init__(self, file: str):
        self.vocabulary = v = Vocabulary(file)
        self.right, self.left = ({t: v.edge(t, side) for t in v.length} for side in (1, 0))
        self.pairs: dict[int, bool] = {}
        self.names = [v.names.get(i, "") for i in range(max(v.names) + 1)]
        reached = {x: (len(x), t) for x, t in v.ids.items() if t not in v.parts or self._joined_at(*v.parts[t]) == v.born[t]}
        #: The suffix automaton: a state for each beginning of an entry, with the entries that end there as (length, id), longest first.
        self.states: dict[str, list[tuple[int, int]]] = {}
        for symbols in reached:
            for end in range(len(symbols), 0, -1):
                state = symbols[:end]
                if state in self.states:
                    break
                self.states[state] = [reached[state[start:]] for start in range(end) if state[start:] in reached]

    def _joined_at(self, first: int, second: int) -> float:
        """Rank of the first merge across the border of two neighbours; infinite when they stay apart."""
        merges, born, joined = self.vocabulary.merges, self.vocabulary.born, math.inf
        for a, a_taken in self.right[first]:
            for b, b_taken in self.left[second]:
                rank = merges.get((a, b))
                if rank is not None:
                    rank = max(rank, born[a], born[b])
                    # Of equal merges the leftmost comes first, so a tie on the right-hand side joins and one on the left doesn't.
                    if rank < a_taken and rank <= b_taken:
                        joined = min(joined, rank)
        return joined

    def _follows(self, first: int, second: int) -> bool:
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        known = self.pairs[first << 32 | second] = self._joined_at(first, second) == math.inf
        return known

    def word(self, word: str) -> bytes:
        """Ids of one word, as little-endian 32-bit integers."""
        symbols = word.encode().decode("latin-1")
        if self.vocabulary.suffix:
            symbols = symbols[:-1] + chr(ord(symbols[-1]) + WORD_END)
        states, pairs, start = self.states, self.pairs, 0
        last = [0] * (len(symbols) + 1)
        for end in range(1, len(symbols) + 1):
            while symbols[start:end] not in states:
                start += 1
            for length, token in states[symbols[start:end]]:
                if length == end:
                    break
                before = last[end - length]
                fits = pairs.get(before << 32 | token)
                if fits or fits is None and self._follows(before, token):
                    break
            last[end] = token
        ids, at = [], len(symbols)
        while at:
            ids.append(last[at])
            at -= self.vocabulary.length[last[at]]
        return b"".join([i.to_bytes(4, "little") for i in reversed(ids)])

    def __missing__(self, piece: str) -> bytes:
        words = self.vocabulary.words.findall(piece)
        ids = self.word(piece) if words == [piece] else b"".join(map(self.__getitem__, words))
        if len(self) < REMEMBERED and len(piece) <= LONGEST_REMEMBERED:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text; the strings of special tokens become those tokens, as they do in the file's own library."""
        v, ids = self.vocabulary, []
        for part in v.special_pattern.split(text) if any(s in text for s in v.special) else [text]:
            if part in v.special:
                ids.append(v.special[part].to_bytes(4, "little"))
                continue
            # Lower-casing goes letter by letter: a capital sigma has one small form wherever it stands.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            ids += map(self.__getitem__, [part] if SEPARATORS.search(part) else part.split())
        return b"".join(ids)

    def decode(self, ids: bytes) -> str:
        """The entries' names joined by spaces: what a file without a decoder asks for."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_ENCODERS: dict[str, PrefixEncoder] = {}


def _encoder(file: str) -> PrefixEncoder:
    """One encoder for each tokenizer file and worker process."""
    key = hashlib.sha256(file.encode()).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = PrefixEncoder(file)
    return _ENCODERS[key]


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text, and the text that they decode to.

    Returns ``id_col``, ``token_ids`` (little-endian unsigned 32-bit integers)
    and ``decoded``. A null text counts as empty; an empty text has no ids and
    decodes to "". Repeated rows give repeated results; other columns are not
    read. ``tokenizer_file`` is read where the job is planned and sent to the
    executors: a vocabulary does not grow with the documents.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        file = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(file.value)
        for part, texts in text_slices(batches, "text"):
            ids = [encoder.encode(text or "") for text in texts]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.string())], ["id", "token_ids", "decoded"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(encode, f"id {rows.schema['id'].dataType.simpleString()}, token_ids binary, decoded string").withColumnRenamed("id", id_col)


def token_digests(encoded: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Count and SHA-256 of each document's ids and decoded text: what to compare between two tokenizer versions."""
    return encoded.select(
        id_col,
        F.expr("cast(octet_length(token_ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
