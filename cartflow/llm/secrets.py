"""Secrets in texts, found through a trigram index.

Each rule's regular expression is turned into a Boolean query over trigrams
that any match must contain: `AKIA[A-Z0-9]+` needs "aki" and "kia". Every
slice of texts gets an inverted index of the trigrams that rules ask for;
intersecting its postings leaves the texts worth running the expression on.
A rule without mandatory trigrams (a run of hexadecimal digits) reads all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from re import _constants as kinds
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.batches import text_slices, with_column


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and the least length of a group for a match to count."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


KEY = "(?:[A-Z]+ )*PRIVATE KEY-----"
#: A private key reaches to its END line, whatever stands between (headers, line breaks written as backslash and n); one that is cut off, as far as it looks like a key.
PRIVATE_KEY = (
    rf"-----BEGIN {KEY}(?:(?:[^-]++|-(?!----(?:BEGIN|END) {KEY}))*+-----END {KEY}"
    r"|(?:(?:\s|\\+[nr])*+(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+(?:[A-Za-z0-9+/=\s]++|\\+[nr/])*+)"
)
#: Every document is checked for these; where spans start together they are listed in this order.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", PRIVATE_KEY),
    Rule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)
SPANS = "array<struct<kind:string,start:int,end:int>>"
#: More spellings than this of one literal are not worth looking up one by one.
SPELLINGS = 16



def trigram_query(pattern: str) -> list[frozenset[frozenset[str]]]:
    """Conditions that every match meets, in lower case: for each, one of its sets of trigrams is all there.

    An empty list means that the expression has no mandatory trigram.
    """
    conditions: list[frozenset[frozenset[str]]] = []

    def close(spellings: set[str]) -> set[str]:
        if spellings and min(map(len, spellings)) >= 3:
            conditions.append(frozenset(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in spellings))
        return {""}

    def exact(items) -> set[str] | None:
        """All strings that a part can match, if they are few."""
        found = {""}
        for kind, value in items:
            if kind is kinds.LITERAL:
                more = {chr(value).lower()}
            elif kind is kinds.SUBPATTERN:
                more = exact(value[3])
            elif kind is kinds.BRANCH:
                ways = [exact(way) for way in value[1]]
                more = None if None in ways else set().union(*ways)
            elif kind is kinds.MAX_REPEAT and value[1] == 1:
                more = exact(value[2])
                more = more and (more | {""} if value[0] == 0 else more)
            elif kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value):
                more = {chr(v).lower() for _, v in value}
            else:
                return None
            if more is None or len(found) * len(more) > SPELLINGS:
                return None
            found = {a + b for a, b in product(found, more)}
        return found

    def walk(items, run: set[str]) -> set[str]:
        for item in items:
            more = exact([item])
            if more is not None and len(run) * len(more) <= SPELLINGS:
                run = {a + b for a, b in product(run, more)}
                continue
            run = close(run)
            if item[0] is kinds.SUBPATTERN:
                run = walk(item[1][3], run)
            elif item[0] is kinds.MAX_REPEAT and item[1][0] > 0:
                close(walk(item[1][2], run))
        return run

    close(walk(parser.parse(pattern, re.ASCII), {""}))
    return conditions


class Scanner:
    """The rules with their queries, for use in a task."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(order, rule, re.compile(rule.pattern, re.ASCII), trigram_query(rule.pattern)) for order, rule in enumerate(rules)]
        self.wanted = np.zeros(1 << 24, bool)
        self.wanted[[self._code(t) for *_, query in self.rules for ways in query for way in ways for t in way]] = True

    @staticmethod
    def _code(trigram: str) -> int:
        return int.from_bytes(trigram.encode("ascii"), "big")

    def postings(self, texts: list[bytes]) -> dict[int, np.ndarray]:
        """For each trigram that rules ask for, which texts have it."""
        joined = np.frombuffer(b"\0\0".join(texts).lower(), np.uint8).astype(np.uint32)
        if len(joined) < 3:
            return {}
        codes = joined[:-2] << 16 | joined[1:-1] << 8 | joined[2:]
        at = np.flatnonzero(self.wanted[codes])
        of = np.searchsorted(np.cumsum([len(t) + 2 for t in texts]), at, side="right")
        found: dict[int, np.ndarray] = {}
        for code, text in set(zip(codes[at].tolist(), of.tolist(), strict=True)):
            found.setdefault(code, np.zeros(len(texts), bool))[text] = True
        return found

    def scan(self, texts: list[str]) -> list[list[tuple[str, int, int]]]:
        """Spans of every text by start, then by the order of the rules."""
        index, none = self.postings([t.encode("utf-8", "replace") for t in texts]), np.zeros(len(texts), bool)
        spans: list[list[tuple[int, int, str, int]]] = [[] for _ in texts]
        for order, rule, pattern, query in self.rules:
            candidates = np.ones(len(texts), bool)
            for ways in query:
                candidates &= np.any([np.all([index.get(self._code(t), none) for t in way], axis=0) for way in ways], axis=0)
            for i in np.flatnonzero(candidates):
                spans[i] += [(m.start(), order, rule.kind, m.end()) for m in pattern.finditer(texts[i]) if len(m[rule.group]) >= rule.least]
        return [[(kind, start, end) for start, _, kind, end in sorted(found)] for found in spans]


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every document with its ``secrets``: kind, start and end (exclusive, in code points), by start and then in the order of ``rules``.

    Matches of one rule do not overlap; those of different rules can. A null
    or empty text has none. Repeated rows give repeated results; other
    columns are not read.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for part, texts in text_slices(batches, "text"):
            found = [[dict(zip(("kind", "start", "end"), span, strict=True)) for span in spans] for spans in scanner.scan([t or "" for t in texts])]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found, kind)], ["id", "secrets"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(scan, f"id {rows.schema['id'].dataType.simpleString()}, secrets {SPANS}").withColumnRenamed("id", id_col)


def redact_secrets(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret replaced by its kind in angle brackets; overlapping ones become one, named for the first.

    All columns and rows stay; a text without secrets, or null, is unchanged.
    """

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for part, texts in text_slices(batches, text_col):
            for i, spans in enumerate(scanner.scan([t or "" for t in texts])):
                if spans:
                    pieces, at = [], 0
                    for kind, start, end in spans:
                        if start >= at:
                            pieces += [texts[i][at:start], f"<{kind}>"]
                        at = max(at, end)
                    texts[i] = "".join([*pieces, texts[i][at:]])
            yield with_column(part, text_col, pa.array(texts, part.schema.field(text_col).type))

    return docs.mapInArrow(redact, docs.schema)


def secret_report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document: counts by base kind, a digest of the base spans to compare runs by, and all spans as text (``kind:start:end``, comma-joined)."""
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        id_col,
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(text(base), 256).alias("base_sha256"),
        text(F.col("secrets")).alias("spans"),
    )
