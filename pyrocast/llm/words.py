"""Words of whole Arrow text columns as 64-bit hashes, without a Python loop over words.

A column's bytes are treated as one stream. A word's hash is a polynomial
over its bytes, read off running sums, then scrambled; words that differ
only in ASCII case share a hash.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes hashed at a time; a longer word is hashed whole.
BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64)
_VALUES[ord("A"):ord("Z") + 1] = _VALUES[ord("a"):ord("z") + 1]


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of the bytes that separate words, from inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Words are runs of anything but ASCII white space.
SPACES = separators((0x20, 0x20), (0x09, 0x0D))
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
PUNCTUATION = separators((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


class Words(NamedTuple):
    """Words of several texts in order; text i has words bounds[i] to bounds[i + 1]."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column and where each text starts; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    size = max(2 * BLOCK, 1 << (n - 1).bit_length())
    if size not in _POWERS:
        steps = [np.full(size, x, np.uint64) for x in (_BASE, pow(_BASE, -1, 2**64))]
        for s in steps:
            s[0] = 1
        _POWERS.clear()
        _POWERS[size] = tuple(np.cumprod(s, dtype=np.uint64) for s in steps)
    return _POWERS[size]


def find_words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end bytes of all words, and each text's bounds in them."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(between[data], out=inside[1:-1])
    begins = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    first = offsets[:-1][np.diff(offsets) > 0]  # a word never runs on into the next text
    begins[first] = inside[1:-1][first]
    last = first[first > 0] - 1
    closes[last] = inside[1:-1][last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_words(column, between: np.ndarray = SPACES) -> Words:
    """Hashes of all words of a text column."""
    data, offsets = text_bytes(column)
    starts, ends, bounds = find_words(data, offsets, between)
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + BLOCK, side="right")))
        high = ends[to - 1]
        powers, inverses = _powers(int(high - low) + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_VALUES[data[low:high]] * powers[:high - low], out=sums[1:])
        begin = starts[at:to] - low
        hashes[at:to] = (sums[ends[at:to] - low] - sums[begin]) * inverses[begin]
        at = to
    return Words(scramble(hashes), bounds, starts, ends)


_MIX = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` neighbouring words of one text.

    A text of fewer words, but not none, has its whole word sequence as one."""
    n = len(hashes)
    k = min(n, width)
    if not k:
        return hashes
    total = np.full(n - k + 1, k, np.uint64)
    for i in range(k):
        total += hashes[i:n - k + 1 + i] * _MIX[i]
    return scramble(total)
