"""Circulant MinHash signatures.

Two permutations do the work of hundreds: the first places a shingle on a
ring, the second numbers the ring's places. Coordinate k of the signature is
the smallest number found k places behind any shingle, that is, the second
permutation shifted k times. A shingle's numbers lie side by side, so a
signature is a running minimum over short slices.
"""

from __future__ import annotations

import numpy as np

from pyrocast.llm.words import scramble

RING = 1 << 20
_MAX_COORDINATES = 1 << 10
_SLICE = 1 << 10  # shingles looked up at a time

_numbers = np.random.Generator(np.random.PCG64(11)).permutation(RING).astype(np.uint32)
_ring = np.concatenate((_numbers, _numbers[:_MAX_COORDINATES]))


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """The signature of a set of 64-bit shingle hashes, which are not empty."""
    slices = np.lib.stride_tricks.sliding_window_view(_ring, coordinates)
    places = (shingles >> np.uint64(44)).astype(np.int64)
    lowest = slices[places[:_SLICE]].min(axis=0)
    for at in range(_SLICE, len(places), _SLICE):
        np.minimum(lowest, slices[places[at:at + _SLICE]].min(axis=0), out=lowest)
    return lowest


def band_keys(lowest: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` coordinates."""
    bands = lowest.reshape(-1, rows).astype(np.uint64)
    keys = np.arange(len(bands), dtype=np.uint64)
    for column in bands.T:
        keys = scramble(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys
