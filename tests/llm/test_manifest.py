"""The manifest against a tree built in plain Python."""

import hashlib
import random

import pytest

from cartflow.llm import manifest

SCHEMA = "doc_id long, lang string, text string, hash int, rank string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes):
    """The single node above ``nodes``, and for each of them its siblings on the way."""
    ways, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, at in zip(ways, places, strict=True):
            way += nodes[at ^ 1 : (at ^ 1) + 1]
        places = [at // 2 for at in places]
        nodes = [sha(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], ways


def expected(rows):
    groups = {}
    for doc_id, lang, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        groups.setdefault(lang, []).append((doc_id, leaf(doc_id, lang, text)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    inner = {g: climb([h for _, h in groups[g]]) for g in names}
    root, outer = climb([inner[g][0] for g in names])
    return sorted((str(d), h, inner[g][0], root, sha(*way, *above)) for g, above in zip(names, outer, strict=True) for (d, h), way in zip(groups[g], inner[g][1], strict=True))


def prove(df):
    found = manifest.prove_rows(df, manifest.digest("doc_id", "lang", "text"), "lang", "doc_id", keep=("rank",))
    return found.select("*", manifest.siblings_digest().alias("siblings"), manifest.folded("leaf").alias("again"), manifest.folded(manifest.digest("rank")).alias("wrong")).collect()


@pytest.mark.parametrize("levels", [3, 10])
def test_proofs_equal_those_of_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 1 << levels)
    r = random.Random(levels)
    rows = [(i * 3, r.choice(["en", "en", "en", "é", "zz", None]), r.choice([None, "", "é x"]), 1, "a") for i in range(60)] + [(500, "one", "x", None, None)]
    found = prove(spark.createDataFrame(rows, SCHEMA))
    assert sorted((str(p.doc_id), p.leaf, p.subroot, p.root, p.siblings) for p in found) == expected(rows)
    assert all(p.again == p.root != p.wrong for p in found)


def test_odd_tables(spark):
    repeated = [(None, None, None, None, None)] * 2 + [(7, "en", "x" * 100_000, 1, "b")] * 3
    found = prove(spark.createDataFrame(repeated, SCHEMA))
    assert sorted((str(p.doc_id), p.leaf, p.subroot, p.root, p.siblings) for p in found) == expected(repeated)
    alone = prove(spark.createDataFrame([(1, "en", "x", 1, "b")], SCHEMA))
    assert [(p.leaf, p.root, p.proof, p["rank"]) for p in alone] == [(leaf(1, "en", "x"),) * 2 + ([], "b")]
    assert prove(spark.createDataFrame([], SCHEMA)) == []
