"""The Burrows-Wheeler transform of a collection of strings, built column by column.

All strings are aligned at their ends. Round j inserts the suffix of length j
of every string that has one: a single symbol for each string and round. Where
a suffix goes follows from the transform of the round before, since the suffix
it extends already has its place there. The lengths of common prefixes between
neighbours are carried along. Both arrays live in files that each round reads
and writes from front to back.
"""

from __future__ import annotations

import os
import tempfile
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class CollectionBWT:
    """``symbols``: the transform, 0 for the end of a string. ``common``: the prefix that each suffix shares with the one before, up to a limit."""

    symbols: np.ndarray
    common: np.ndarray
    strings: int

    def ranks(self) -> np.ndarray:
        """From the place of each suffix to that of the suffix one symbol longer."""
        ranks = np.empty(len(self.symbols), np.int64)
        ranks[np.argsort(self.symbols, kind="stable")] = np.arange(len(ranks))
        return ranks


def _least(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The minimum of ``values`` between ``first`` and ``last``, both included, for each pair."""
    found = np.empty(len(first), values.dtype)
    level = np.frexp(last - first + 1)[1] - 1
    for k in range(int(level.max(initial=-1)) + 1):
        own = np.flatnonzero(level == k)
        found[own] = np.minimum(values[first[own]], values[last[own] - (1 << k) + 1])
        values = np.minimum(values[: -(1 << k)], values[1 << k :]) if len(values) > 1 << k else values
    return found


def build(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, limit: int) -> CollectionBWT:
    """The transform of the strings ``data[start:end]``, none empty, of symbols from 1 to 255; common prefixes count up to ``limit`` (at most 254)."""
    lengths, count = ends - starts, len(starts)
    with tempfile.TemporaryDirectory() as folder:
        files = os.path.join(folder, "symbols"), os.path.join(folder, "common")

        def store(*arrays: np.ndarray) -> None:
            for path, array in zip(files, arrays, strict=True):
                array.tofile(path)

        store(data[ends - 1], np.zeros(count, np.uint8))
        place = np.arange(count)
        for size in range(1, int(lengths.max(initial=0)) + 1):
            symbols, common = (np.fromfile(path, np.uint8) for path in files)
            order = np.argsort(symbols, kind="stable")
            own = np.flatnonzero(lengths >= size)
            shift = len(own)  # strings that have ended stand first in the order, the empty suffixes of all strings in the transform
            extended, owner = np.zeros(len(order), bool), np.empty(len(order), np.int64)
            extended[place[own]], owner[place[own]] = True, own
            ranks = np.flatnonzero(extended[order])
            place[owner[order[ranks]]] = ranks + shift
            new = np.zeros(len(symbols) + len(own), bool)
            new[place[own]] = True
            after = np.r_[False, new[:-1]]
            grown = np.empty(len(new), np.uint8)
            grown[~new] = symbols
            grown[place[own]] = np.where(lengths[own] > size, data[np.maximum(ends[own] - size - 1, 0)], 0)
            shared = np.empty(len(new), np.uint8)
            shared[~new] = common
            changed = np.flatnonzero(new | after)
            changed = changed[changed >= count]
            here, before = order[changed - shift], order[np.maximum(changed - shift - 1, 0)]
            alike = (symbols[here] == symbols[before]) & (changed > count)
            shared[changed] = 0
            shared[changed[alike]] = np.minimum(_least(common, before[alike] + 1, here[alike]), limit - 1) + 1
            store(grown, shared)
        symbols, common = (np.fromfile(path, np.uint8) for path in files)
    return CollectionBWT(symbols, common, count)
