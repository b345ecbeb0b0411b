"""Minimal perfect hashing of 64-bit keys by cascading bit arrays.

Level by level, keys are thrown onto a bit array; those that land alone keep
their bit, the others try the next, smaller level. A key's number is the rank
of its bit among all set bits, so n keys get the numbers 0 to n - 1 at about
four bits each. Looking one up takes a bit test a level, two levels on average.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from pyrocast.llm.words import scramble

# Bits of a level for each key that reaches it.
ROOM = 2
MAX_LEVELS = 64
_LEVEL = 0x9E3779B97F4A7C15


class PerfectHash(NamedTuple):
    """All levels' bits in 64-bit words, the set bits before each word, and where levels begin."""

    words: np.ndarray
    ranks: np.ndarray
    levels: np.ndarray


def _bit(keys: np.ndarray, level: int, levels: np.ndarray) -> np.ndarray:
    first, end = levels[level], levels[level + 1]
    return first + (scramble(keys + np.uint64(_LEVEL * (level + 1) % 2**64)) % np.uint64(end - first)).astype(np.int64)


def build(keys: np.ndarray) -> PerfectHash:
    """A hash for distinct 64-bit keys."""
    levels, bits = [0], []
    while len(keys):
        if len(levels) > MAX_LEVELS:
            raise ValueError("a perfect hash needs distinct keys")
        levels.append(levels[-1] + 64 * -(-ROOM * len(keys) // 64))
        at = _bit(keys, len(bits), np.array(levels)) - levels[-2]
        hits = np.bincount(at, minlength=levels[-1] - levels[-2])
        bits.append(hits == 1)
        keys = keys[hits[at] > 1]
    words = np.packbits(np.concatenate(bits), bitorder="little").view(np.uint64) if bits else np.zeros(0, np.uint64)
    ranks = np.cumsum(np.bitwise_count(words), dtype=np.uint32) - np.bitwise_count(words)
    return PerfectHash(words, ranks.astype(np.uint32), np.array(levels, np.uint64))


def find(table: PerfectHash, keys: np.ndarray) -> np.ndarray:
    """Each key's number, or -1. A key the hash was not built for may get any number."""
    found = np.full(len(keys), -1, np.int64)
    left = np.arange(len(keys))
    levels = table.levels.astype(np.int64)
    for level in range(len(levels) - 1):
        at = _bit(keys[left], level, levels)
        word, place = table.words[at >> 6], (at & 63).astype(np.uint64)
        hit = (word >> place) & np.uint64(1) == 1
        before = np.bitwise_count(word & ((np.uint64(1) << place) - np.uint64(1)))
        found[left[hit]] = table.ranks[at[hit] >> 6] + before[hit]
        left = left[~hit]
    return found
