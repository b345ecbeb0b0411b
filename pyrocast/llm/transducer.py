"""A deterministic transducer that counts the tokens of byte-pair encoding.

Byte-pair encoding merges symbols by priority, which looks like a job that
needs the whole word. It does not: of all tokens that end at a position of a
word, exactly one can close an encoding of the text so far, namely the one
that stays intact beside the token before it. What later symbols can still
change is therefore settled by the starts of tokens that are not finished
yet. That makes a finite state, and a symbol leads from one state to one
other state while the number of tokens changes by a known amount.

States and transitions are compiled when a word first needs them.
"""

from __future__ import annotations

# Compiled transitions a process keeps before it starts again with none.
MAX_TRANSITIONS = 600_000


class CountingTransducer:
    """Counts the tokens of words given as sequences of base symbols.

    ``merges`` lists the pairs in order of priority, ``end`` is the mark that
    the last symbol of a word carries.
    """

    def __init__(self, vocabulary, merges, end: str = "</w>", max_transitions: int = MAX_TRANSITIONS):
        self.end = end
        self.tokens = set(vocabulary)
        merges = [tuple(pair) for pair in merges]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.made = {a + b: (rank, a, b) for rank, (a, b) in reversed(list(enumerate(merges)))}
        self.prefixes = {token[:k] for token in self._plain(vocabulary) for k in range(1, len(token))}
        self.max_transitions = max_transitions
        self.stays: dict[tuple[str, str], bool] = {}
        self._forget()

    def _plain(self, vocabulary):
        """Tokens by symbols: the end mark makes no symbol of its own."""
        return [t[: -len(self.end)] if t.endswith(self.end) else t for t in vocabulary]

    def _forget(self) -> None:
        self.size = 0
        self.states: dict[tuple, dict] = {}
        self.start = self._state((("", "", 0),))

    def _state(self, key: tuple) -> dict:
        """The transition table of a state; under None it holds its key."""
        if key not in self.states:
            self.states[key] = {None: key}
        return self.states[key]

    def _intact(self, left: str, right: str) -> bool:
        """Whether two neighbouring tokens stay as they are when their joint text is encoded.

        Undoes the merges that face each other, the latest first. Any pair
        across the border that would have merged before them breaks the tokens up.
        """
        if not left:
            return True
        pair = (left, right)
        if pair not in self.stays:
            undone, stays = len(self.ranks), True
            while True:
                if self.ranks.get((left, right), undone) < undone:
                    stays = False
                    break
                a, b = self.made.get(left), self.made.get(right)
                if a is None and b is None:
                    break
                if b is None or (a is not None and a[0] > b[0]):
                    undone, left = a[0], a[2]
                else:  # of equal merges the left one comes first
                    undone, right = b[0] + 1, b[1]
            self.stays[pair] = stays
        return self.stays[pair]

    def _compile(self, state: dict, symbol: str, last: bool) -> tuple[dict, int]:
        """The transition of ``state`` for ``symbol``: the next state and the tokens it adds."""
        if self.size >= self.max_transitions:
            self.stays.clear()
            key = state[None]
            self._forget()
            state = self._state(key)
        total, token, going = None, "", []
        for text, before, count in state[None]:
            grown = text + symbol
            closed = grown + self.end if last else grown
            if total is None and closed in self.tokens and self._intact(before, closed):
                total, token = count + 1, closed
            if not last and grown in self.prefixes:
                going.append((grown, before, count))
        if total is None:
            raise ValueError(f"no token of the vocabulary closes the symbol {symbol!r}")
        target = self.start if last else self._state(
            tuple((text, before, count - total) for text, before, count in going) + (("", token, 0),))
        state[symbol + self.end if last else symbol] = target, total
        self.size += 1
        return target, total

    def count(self, symbols: str) -> int:
        """Number of tokens of one whole word."""
        if not symbols:
            return 0
        state, total = self.start, 0
        for symbol in symbols[:-1]:
            state, added = state.get(symbol) or self._compile(state, symbol, False)
            total += added
        closing = symbols[-1]
        return total + (state.get(closing + self.end) or self._compile(state, closing, True))[1]
