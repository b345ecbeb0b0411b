"""Words one edit apart, by k-d trees over vectors of letter counts.

A changed letter lowers one count by one and raises another; an inserted
letter raises one. Words one edit apart are therefore close in letter counts
whatever the order of their letters, and a range search in a k-d tree finds
all candidates. The order of letters is compared only for those.

Counts are kept as unary digits, so that "at least k of this letter" is one
bit, a cut of the tree is a test of one bit, and the distance of two vectors
is the number of bits in which they differ. Letters beyond a to z share six
dimensions and counts stop at four: both can only shorten distances.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

DIMENSIONS, COUNTS = 32, 4
# Points below which a cell is searched without further cuts, and pairs compared at a time.
LEAF, AT_ONCE = 64, 1 << 22


class Vectors(NamedTuple):
    """Letters of some words of one length, and their counts: ``few`` says 'one' and 'two or more', ``many`` 'three' and 'four'."""

    letters: np.ndarray
    few: np.ndarray
    many: np.ndarray

    def take(self, at: np.ndarray) -> Vectors:
        return Vectors(self.letters[at], self.few[at], self.many[at])


class Node(NamedTuple):
    """A cut by one bit of ``few``, or a leaf with its number."""

    bit: int
    without: Node | int
    having: Node | int


def vectors(words: list[str], length: int) -> Vectors:
    """Vectors of words that have ``length`` code points each."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), length)
    plain = (letters >= ord("a")) & (letters <= ord("z"))
    dimension = np.where(plain, letters - ord("a"), 26 + letters % 6).astype(np.int64)
    counts = np.zeros(len(words) * DIMENSIONS, np.int64)
    for column in dimension.T:  # each word occurs once in a column
        counts[np.arange(len(words)) * DIMENSIONS + column] += 1
    digits = counts.reshape(len(words), DIMENSIONS, 1) > np.arange(COUNTS)
    few, many = (np.packbits(part.reshape(len(words), 64), axis=1, bitorder="little").view(np.uint64).ravel()
                 for part in (digits[:, :, :2], digits[:, :, 2:]))
    return Vectors(letters, few, many)


def _has(few: np.ndarray, bit: int) -> np.ndarray:
    return (few >> np.uint64(bit)) & np.uint64(1) == 1


def best_cut(few: np.ndarray) -> int | None:
    """The bit that halves the points best; none if all points are alike."""
    shares = np.array([np.count_nonzero(_has(few, bit)) for bit in range(64)])
    bit = int(np.argmin(np.abs(2 * shares - len(few))))
    return bit if 0 < shares[bit] < len(few) else None


def plan_cells(few: np.ndarray, cells: int, first: int = 0) -> Node | int:
    """A tree with up to ``cells`` leaves of about equal numbers of points, numbered from ``first``."""
    bit = best_cut(few) if cells > 1 else None
    if bit is None:
        return first
    having = _has(few, bit)
    share = min(cells - 1, max(1, round(cells * np.count_nonzero(~having) / len(few))))
    return Node(bit, plan_cells(few[~having], share, first), plan_cells(few[having], cells - share, first + share))


def visit(tree: Node | int, few: np.ndarray, gains: int, losses: int) -> list[tuple[int, np.ndarray]]:
    """(leaf, words) for all leaves whose box may hold a neighbour of a word.

    A neighbour has at most ``gains`` counts more and ``losses`` counts less than the word."""
    found = []

    def go(node: Node | int, at: np.ndarray, more: np.ndarray, less: np.ndarray) -> None:
        if not len(at):
            return
        if not isinstance(node, Node):
            found.append((node, at))
            return
        having = _has(few[at], node.bit)
        stay = having | (more < gains)
        go(node.having, at[stay], (more + ~having)[stay], less[stay])
        stay = ~having | (less < losses)
        go(node.without, at[stay], more[stay], (less + having)[stay])

    none = np.zeros(len(few), np.int8)
    go(tree, np.arange(len(few)), none, none)
    return found


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether the rows of two arrays of letters differ by one replaced letter, or by one more in ``long``."""
    if short.shape[1] == long.shape[1]:
        return np.count_nonzero(short != long, axis=1) == 1
    same = short == long[:, :-1]
    prefix = np.where(same.all(axis=1), short.shape[1], np.argmin(same, axis=1))
    behind = np.arange(short.shape[1]) >= prefix[:, None]
    return ((short == long[:, 1:]) | ~behind).all(axis=1)


def _compare(points: Vectors, queries: Vectors, p: np.ndarray, q: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs among some points and queries, by number, that are one edit apart."""
    found = []
    rows = max(1, AT_ONCE // max(1, len(q)))
    for at in range(0, len(p), rows):
        some = p[at:at + rows]
        a, b = np.nonzero(np.bitwise_count(points.few[some][:, None] ^ queries.few[q][None, :]) <= most)
        a, b = some[a], q[b]
        near = np.bitwise_count(points.few[a] ^ queries.few[b]) + np.bitwise_count(points.many[a] ^ queries.many[b]) <= most
        a, b = a[near], b[near]
        step = max(1, AT_ONCE // max(1, points.letters.shape[1]))
        for i in range(0, len(a), step):
            x, y = a[i:i + step], b[i:i + step]
            edit = one_edit(queries.letters[y], points.letters[x])
            found.append((x[edit], y[edit]))
    return tuple(np.concatenate(side) if found else np.zeros(0, np.int64) for side in (zip(*found) if found else ((), ())))


def near_pairs(points: Vectors, queries: Vectors) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (point, query) one edit apart; queries are as long as points or one letter shorter."""
    if not len(points.few) or not len(queries.few):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    losses = int(points.letters.shape[1] == queries.letters.shape[1])
    cells = -(-len(points.few) // LEAF)
    tree = plan_cells(points.few, cells)
    home = dict(visit(tree, points.few, 0, 0))
    pairs = [_compare(points, queries, home[leaf], at, 1 + losses)
             for leaf, at in visit(tree, queries.few, 1, losses) if leaf in home]
    return tuple(np.concatenate(side) for side in zip(*pairs)) if pairs else (np.zeros(0, np.int64),) * 2
