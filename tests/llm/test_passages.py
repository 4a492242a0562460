"""Passage removal against plain restatements of what a repeat is."""

import random
import re

import numpy as np
import pytest

from cartflow.llm import bwt, repeats, suffixes


def repeated_words(rows, window):
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in rows}
    first = {}
    for d in sorted(words):
        for i in range(len(words[d]) - window + 1):
            first.setdefault(tuple(words[d][i : i + window]), (d, i))
    out = {}
    for d, own in words.items():
        gone = [False] * len(own)
        for i in range(len(own) - window + 1):
            if first[tuple(own[i : i + window])] < (d, i):
                gone[i : i + window] = [True] * window
        out[d] = (len(own), sum(gone), " ".join(w for w, g in zip(own, gone, strict=True) if not g))
    return out


def repeated_bytes(rows, window):
    texts, first = {d: (t or "").encode() for d, t in rows}, {}
    for d in sorted(texts):
        for i in range(len(texts[d]) - window + 1):
            first.setdefault(texts[d][i : i + window], d)
    out = {}
    for d, own in texts.items():
        gone = bytearray(len(own))
        for i in range(len(own) - window + 1):
            if first[own[i : i + window]] < d:
                gone[i : i + window] = b"\1" * window
        out[d] = (len(own), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(b for b, g in zip(own, gone, strict=True) if not g))
    return out


def word_rows():
    r = random.Random(3)
    some = lambda n, k: [r.choice("a\x1f\xa0defghijklmnopqrst"[:k]) * r.randint(1, 2) for _ in range(n)]
    passages = [*(some(60, 8) for _ in range(8)), ["x"] * 70, ["u", "v"] * 40]
    rows = []
    for d in range(300):
        words = []
        for _ in range(r.randint(0, 6)):
            start = r.randint(0, 40)
            words += r.choice([some(r.randint(0, 40), 20), r.choice(passages)[start : start + r.randint(5, 60)]])
        rows.append((d * 3, None if d % 50 == 0 else "".join(w + r.choice([" ", "\n", "  ", "\t \x0b"]) for w in words)))
    return rows


def byte_rows():
    r = random.Random(3)
    some = lambda n: "".join(r.choice("abcdéfghij klmnopqrst\0") for _ in range(n))
    passages = [*(some(400) for _ in range(8)), "a" * 300, "ab" * 200]
    rows = []
    for d in range(300):
        text = ""
        for _ in range(r.randint(0, 5)):
            start = r.randint(0, 250)
            text += r.choice([some(r.randint(0, 100)), r.choice(passages)[start : start + r.randint(10, 200)]])
        rows.append((d * 3, None if d % 50 == 0 else text))
    return rows


@pytest.mark.parametrize(("window", "anchor"), [(20, 8), (5, 2)])
def test_repeated_words_go(spark, many_chunks, window, anchor):
    rows = word_rows()
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), window=window, anchor=anchor)
    expected = repeated_words(rows, window)
    assert sum(v[1] for v in expected.values()) > 500
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found.collect()} == expected


@pytest.mark.parametrize(("window", "anchor"), [(50, 32), (12, 4)])
def test_repeated_bytes_go(spark, many_chunks, window, anchor):
    rows = byte_rows()
    found = suffixes.remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string"), window=window, anchor=anchor)
    expected = repeated_bytes(rows, window)
    assert sum(v[1] for v in expected.values()) > 10_000
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()} == expected


def test_transform_equals_sorted_suffixes():
    r = random.Random(1)
    for _ in range(200):
        strings = ["".join(r.choice("abc"[: r.randint(1, 3)]) for _ in range(r.randint(1, 12))) for _ in range(r.randint(1, 9))]
        ends = np.cumsum([len(s) for s in strings])
        built = bwt.build(np.frombuffer("".join(strings).encode(), np.uint8), ends - [len(s) for s in strings], ends, 6)
        suffix = sorted((s[start:] + "\0", i, start) for i, s in enumerate(strings) for start in range(len(s) + 1))
        shared = [next((k for k in range(6) if k >= min(len(a), len(b)) - 1 or a[k] != b[k]), 6) for (a, *_), (b, *_) in zip(suffix, suffix[1:], strict=False)]
        assert built.symbols.tolist() == [ord(strings[i][start - 1]) if start else 0 for _, i, start in suffix]
        assert built.common.tolist() == [0, *shared]


def test_odd_rows(odd_documents):
    found = sorted((r.doc_id is None, r.doc_id or 0, r.n_words, r.n_removed) for r in repeats.remove_repeats(odd_documents).collect())
    # Within the first text each sentence but the first is a repeat; the row without an id comes last, so nothing of it is new.
    assert found == [(False, 1, 270, 261), (False, 1, 270, 261), (False, 2, 0, 0), (False, 3, 0, 0), (False, 4, 1, 0), (False, 5, 4, 0), (True, 0, 270, 270)]
    found = sorted((r.doc_id is None, r.doc_id or 0, r.n_bytes, r.n_removed, r.n_spans) for r in suffixes.remove_repeated_bytes(odd_documents).collect())
    assert found == [(False, 1, 1350, 0, 0), (False, 1, 1350, 0, 0), (False, 2, 0, 0, 0), (False, 3, 0, 0, 0), (False, 4, 100_000, 0, 0), (False, 5, 13, 0, 0), (True, 0, 1350, 1350, 1)]


def test_no_rows(odd_documents):
    none = odd_documents.where("false")
    assert repeats.remove_repeats(none).count() == 0
    assert suffixes.remove_repeated_bytes(none).count() == 0
