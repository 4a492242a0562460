"""The similarity join against a comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from cartflow.llm import minhash
from cartflow.llm.components import components
from cartflow.llm.jaccard import similar_documents
from cartflow.llm.minhash import connecting


def groups(rows, width=5, least=75):
    sets = {}
    for d, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[d] = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
    parent = {d: d for d in sets}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    for a in sorted(sets):
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= least * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {d: (len(sets[d]), root(d)) for d in sets}


def variants(r):
    """Documents drawn from a few texts, with words changed and ends cut off."""
    some = lambda n: [r.choice(["a", "B", "cc", "dd", "e", "É", "Gg", "h", "ij", "k", "l", "m"]) for _ in range(n)]
    bases, rows = [some(r.choice([3, 8, 20, 60, 150])) for _ in range(25)], []
    for d in range(400):
        words = list(r.choice(bases)) if r.random() < 0.85 else some(r.randint(0, 60))
        for _ in range(r.randint(0, 4)):
            if words:
                words[r.randrange(len(words))] = r.choice(["zz", "y", "x"])
        rows.append((d * 2 + 1, " ".join(words[: int(len(words) * r.choice([1, 1, 0.9, 0.7]))]) if d % 60 else None))
    return rows


def test_groups_equal_those_of_all_pairs(spark, many_chunks):
    rows = variants(random.Random(5))
    expected = groups(rows)
    assert 50 < len({c for _, c in expected.values()}) < 350
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in found} == expected


@pytest.mark.parametrize("long", [5, 1000])
def test_minhash_groups_equal_those_of_all_pairs(spark, monkeypatch, long):
    monkeypatch.setattr(minhash, "LONG", long)
    rows = variants(random.Random(6))
    expected = groups(rows, 2, 80)
    assert 50 < len({c for _, c in expected.values()}) < 350
    found = minhash.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in found} == expected


def test_minhash_compares_large_clusters_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", 150)
    monkeypatch.setattr(minhash, "PIVOTS", 2)
    rows = variants(random.Random(7))
    found = minhash.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in found} == groups(rows, 2, 80)


def test_links_of_a_list_do_not_grow_with_its_pairs():
    n = 300
    signature = np.tile(np.arange(minhash.COORDINATES, dtype=np.uint8), (n, 1))
    signature[np.arange(n), np.arange(n) % minhash.COORDINATES] = 255
    columns = {"key": [7] * n, "low": [0] * n, "high": [0] * n, "id": range(n), "n_shingles": [90] * n, "component": range(n), "signature": [s.tobytes() for s in signature]}
    links = minhash._gather(pa.table(columns), minhash.LEAST).to_pylist()
    assert len(links) == n - 1 and {x for link in links for x in link.values()} == set(range(n))


def test_connecting_links_equal_those_of_all_pairs():
    r = np.random.default_rng(3)
    reach = lambda m: np.linalg.matrix_power(m + np.eye(len(m)), len(m)) > 0
    for n in (1, 2, 30, 60):
        similar = np.triu(r.random((n, n)) < 1.2 / n, 1)
        similar |= similar.T
        links, chosen = connecting(np.arange(n), lambda row, others: similar[row, others]), np.zeros((n, n), bool)
        for a, b in links:
            chosen[a, b] = chosen[b, a] = True
        assert len(links) < n and not (chosen & ~similar).any() and (reach(chosen) == reach(similar)).all()


def test_minhash_of_odd_rows(odd_documents):
    found = sorted(minhash.near_copies(odd_documents).collect(), key=lambda r: (r.doc_id is None, r.doc_id or 0))
    assert [(r.doc_id, r.n_shingles, r.component_id) for r in found] == [(1, 9, 1), (1, 9, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 3, 5), (None, 9, None)]
    assert minhash.near_copies(odd_documents.where("false")).count() == 0


def test_odd_rows(odd_documents):
    found = sorted(similar_documents(odd_documents).collect(), key=lambda r: (r.doc_id is None, r.doc_id or 0))
    assert [(r.doc_id, r.n_shingles, r.component_id) for r in found] == [(1, 9, 1), (1, 9, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 1, 5), (None, 9, None)]
    assert similar_documents(odd_documents.where("false")).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(20, 40)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 5 for i in (5, *range(20, 40))}
