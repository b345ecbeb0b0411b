"""Suffix arrays of byte strings by induced sorting, a bucket at a time.

Suffixes are smaller (S) or larger (L) than their right neighbour. Sorting the
S suffixes that follow an L suffix fixes all others: two sweeps over the
buckets of first bytes induce them in linear time. Entries of a bucket are
handled together, so the sweeps run in array operations.
"""

from __future__ import annotations

import numpy as np


def smaller_types(text: np.ndarray) -> np.ndarray:
    """True for every suffix that is smaller than the one behind it; the last one never is."""
    change = np.flatnonzero(text[1:] != text[:-1])
    rises = np.append(text[change + 1] > text[change], False)
    return rises[np.searchsorted(change, np.arange(len(text)))]


def _deal(buckets: list[list[np.ndarray]], text: np.ndarray, found: np.ndarray) -> None:
    """Appends positions to the buckets of their bytes, keeping their order."""
    if len(found):
        order = found[np.argsort(text[found], kind="stable")]
        cuts = np.flatnonzero(np.diff(text[order])) + 1
        for part in np.split(order, cuts):
            buckets[text[part[0]]].append(part)


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The order of all suffixes that follows from the order of the seeds."""
    larger, rising, seeded = ([[] for _ in range(256)] for _ in range(3))
    _deal(seeded, text, seeds)
    _deal(larger, text, np.array([len(text) - 1]))
    for byte in range(256):
        at = 0
        while at < len(larger[byte]):  # grows while runs of one byte are followed
            before = larger[byte][at] - 1
            _deal(larger, text, before[(before >= 0) & ~smaller[before]])
            at += 1
        before = _joined(seeded[byte]) - 1
        _deal(larger, text, before[(before >= 0) & ~smaller[before]])
    done = [_joined(parts) for parts in larger]
    for byte in range(255, -1, -1):  # from the largest suffix down
        at = 0
        while at < len(rising[byte]):
            before = rising[byte][at] - 1
            _deal(rising, text, before[(before >= 0) & smaller[before]])
            at += 1
        before = done[byte][::-1] - 1
        _deal(rising, text, before[(before >= 0) & smaller[before]])
    return _joined([part for byte in range(256) for part in (done[byte], _joined(rising[byte])[::-1])])


def _names(text: np.ndarray, seeds: np.ndarray, in_order: np.ndarray) -> np.ndarray:
    """Ranks of the substrings between seeds, equal for equal ones; by text order of the seeds."""
    place = np.searchsorted(seeds, in_order)
    ends = np.append(seeds[1:], len(text) - 1)[place]
    sizes = ends - in_order
    same = np.concatenate(([False], (sizes[1:] == sizes[:-1]) & (ends[1:] < len(text) - 1) & (ends[:-1] < len(text) - 1)))
    open_, step = np.flatnonzero(same), 0
    while len(open_):  # compares neighbours byte by byte while any are equal
        unequal = text[in_order[open_] + step] != text[in_order[open_ - 1] + step]
        same[open_[unequal]] = False
        open_ = open_[~unequal & (sizes[open_] > step)]
        step += 1
    names = np.empty(len(seeds), np.int64)
    names[place] = np.cumsum(~same) - 1
    return names


def _order(names: np.ndarray) -> np.ndarray:
    """The suffix order of the shorter string of names, by ranks of doubling length."""
    ranks, width = names, 1
    while True:
        behind = np.concatenate((ranks[width:], np.full(min(width, len(ranks)), -1)))
        order = np.lexsort((behind, ranks))
        new = np.concatenate(([0], np.cumsum((np.diff(ranks[order]) != 0) | (np.diff(behind[order]) != 0))))
        ranks = np.empty_like(new)
        ranks[order] = new
        if new[-1] == len(new) - 1:
            return order
        width *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a byte array in sorted order."""
    if len(text) < 2:
        return np.arange(len(text))
    smaller = smaller_types(text)
    seeds = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(seeds) > 1:
        rough = induce(text, smaller, seeds)
        is_seed = np.zeros(len(text), bool)
        is_seed[seeds] = True
        seeds = seeds[_order(_names(text, seeds, rough[is_seed[rough]]))]
    return induce(text, smaller, seeds)


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For every position, the length it shares with its predecessor in sorted order, up to ``most``.

    In text order, hence permuted; positions closer than ``most`` to the end count as 0."""
    shared = np.zeros(len(text), np.int64)
    previous = np.full(len(text), -1)
    previous[order[1:]] = order[:-1]
    at = np.flatnonzero((previous >= 0) & (np.maximum(previous, np.arange(len(text))) <= len(text) - most))
    for step in range(most):
        at = at[text[at + step] == text[previous[at] + step]]
        shared[at] += 1
    return shared
