"""A suffix automaton of word sequences and the windows it looks for in other texts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np


class SuffixAutomaton:
    """Recognises every run of neighbouring words of its items.

    ``items`` are (id, words) with words as numbers. A window is ``width``
    neighbouring words of an item; a shorter item is one window as a whole.
    """

    def __init__(self, items: Iterable[tuple[object, Sequence[int]]], width: int):
        self.width = width
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.windows: dict[int, set] = {}  # by the state that stands for the window
        self.short: dict[int, set] = {}
        self._top: dict[int, int] = {}
        self._whole: dict[int, list] = {}
        items = [(key, words) for key, words in items if len(words)]
        last = 0
        for number, (_, words) in enumerate(items):
            for word in words:
                last = self._extend(last, word)
            last = self._extend(last, -1 - number)  # a border that no text contains
        self.shortest = min((min(len(words), width) for _, words in items), default=width)
        for key, words in items:
            state = 0
            for i, word in enumerate(words):
                state = self.next[state][word]
                if i + 1 >= width:
                    self.windows.setdefault(self.top(state), set()).add(key)
            if len(words) < width:
                self.short.setdefault(state, set()).add((len(words), key))

    def _extend(self, last: int, word: int) -> int:
        """Adds a word behind the text that state ``last`` stands for."""
        new = self._add(self.length[last] + 1, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last < 0:
            self.link[new] = 0
            return new
        target = self.next[last][word]
        if self.length[target] > self.length[last] + 1:
            copy = self._add(self.length[last] + 1, dict(self.next[target]))
            self.link[copy] = self.link[target]
            self.link[target] = copy
            while last >= 0 and self.next[last].get(word) == target:
                self.next[last][word] = copy
                last = self.link[last]
            target = copy
        self.link[new] = target
        return new

    def _add(self, length: int, edges: dict[int, int]) -> int:
        self.next.append(edges)
        self.link.append(0)
        self.length.append(length)
        return len(self.next) - 1

    def top(self, state: int) -> int:
        """The state that stands for the last ``width`` words of a longer match."""
        if state not in self._top:
            at = state
            while self.length[self.link[at]] >= self.width:
                at = self.link[at]
            self._top[state] = at
        return self._top[state]

    def whole_items(self, state: int) -> list[tuple[int, object]]:
        """Short items that may end where ``state`` is reached: (words, id)."""
        if state not in self._whole:
            found, at = [], state
            while at > 0:
                found += self.short.get(at, ())
                at = self.link[at]
            self._whole[state] = found
        return self._whole[state]

    def scan(self, words: list[int], hit: np.ndarray) -> tuple[set, int]:
        """Follows a text: the ids of items with windows in it and the longest match.

        ``hit`` is set to true for each word inside an occurring window.
        """
        state, length, longest, found = 0, 0, 0, set()
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            longest = max(longest, length)
            if length >= self.width:
                found |= self.windows[self.top(state)]
                hit[i + 1 - self.width:i + 1] = True
            if self.short:
                for size, key in self.whole_items(state):
                    if size <= length:
                        found.add(key)
                        hit[i + 1 - size:i + 1] = True
        return found, longest
