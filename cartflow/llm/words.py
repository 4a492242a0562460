"""Words of many texts at once, as arrays of hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cartflow.llm.chunks import BLOCK, mix, span_hashes

#: What stands between words: a space, and the control characters from tab to carriage return.
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


@dataclass(frozen=True)
class Words:
    """All words of some texts in order: where each starts and ends in ``data``, its hash, and its text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    text: np.ndarray

    def join(self, kept: np.ndarray, cut: np.ndarray) -> list[str]:
        """The ``kept`` words between each two ends in ``cut``, joined by one space."""
        codes = np.frombuffer(self.data, np.uint8).copy()
        codes[self.ends] = 0x20
        edges = np.zeros(len(codes) + 1, np.int8)
        edges[self.starts[kept]] += 1
        edges[self.ends[kept] + 1] -= 1
        joined = codes[np.cumsum(edges[:-1], dtype=np.int8) > 0].tobytes()
        ends = np.r_[0, np.cumsum((self.ends - self.starts + 1) * kept)][cut].tolist()
        return [joined[a : b - 1].decode() if b > a else "" for a, b in zip(ends, ends[1:], strict=False)]

    def within(self, width: int) -> np.ndarray:
        """For each window of ``width`` consecutive words, whether it lies within one text."""
        return self.text[: len(self.text) - width + 1] == self.text[width - 1 :] if len(self.text) >= width else np.zeros(0, bool)


def split_words(texts: list[str], lower: bool = False) -> Words:
    """Words of ``texts``; ``lower`` takes A to Z for a to z."""
    encoded = [t.encode() for t in texts]
    data = b" ".join(encoded) + b" "
    data = data.lower() if lower else data
    codes = np.frombuffer(data, np.uint8)
    space = np.zeros(256, bool)
    space[list(SPACES)] = True
    gap = space[codes]
    edges = np.flatnonzero(np.diff(np.r_[True, gap]))
    starts, ends = edges[::2], edges[1::2]
    byte, hashes = mix(np.arange(1, 257, dtype=np.uint64)), np.empty(len(starts), np.uint64)
    cut = np.r_[np.searchsorted(starts, np.arange(0, len(codes), BLOCK)), len(starts)].tolist()
    for a, b in zip(cut, cut[1:], strict=False):
        if a < b:
            hashes[a:b] = span_hashes(byte[codes[starts[a] : ends[b - 1]]], starts[a:b] - starts[a], ends[a:b] - starts[a])
    text = np.searchsorted(np.cumsum([len(e) + 1 for e in encoded]), starts, side="right")
    return Words(data, starts, ends, hashes, text)
