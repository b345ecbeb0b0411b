"""Splitting text into the pieces that a byte-pair tokenizer encodes one by one.

Works for tokenizer files whose pieces never span white space, so that the
tokens of a text are the tokens of its white-space separated words in order.
"""

from __future__ import annotations

import json
import os
import re

from tokenizers import Tokenizer

#: White space for ``str.split`` but not for the tokenizer.
ONLY_PYTHON_SPACES = re.compile("[\x1c-\x1f]")
UNICODE_SPACES = re.compile(r"[^\S\x1c-\x1f]+")

#: Lower-case words that any such tokenizer cuts into their letters and the signs behind them.
_PLAIN = re.compile(r"([a-zß-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")

# Distinct words a process remembers before it starts again with none.
MAX_WORDS = 700_000


def split_words(text: str | None) -> list[str]:
    """White-space separated words as the tokenizer sees them."""
    if not text:
        return []
    if ONLY_PYTHON_SPACES.search(text):
        return [word for word in UNICODE_SPACES.split(text) if word]
    return text.split()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """A tokenizer file taken apart: its special strings, its splitting and its merges."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        self.tokens, self.merges = parts["model"]["vocab"], parts["model"]["merges"]
        self.end_mark = parts["model"]["end_of_word_suffix"]
        self.symbols = WordMemo(lambda char: self.tokenizer.pre_tokenizer.pre_tokenize_str(char)[0][0])
        special = [re.escape(t["content"]) for t in parts["added_tokens"]]
        self.special = re.compile(f"({'|'.join(special)})" if special else "(?!)()")

    def pieces(self, word: str) -> tuple[list[str], int]:
        """Pieces of a word, spelled in the tokenizer's symbols, and its number of special strings."""
        if plain := _PLAIN.fullmatch(word.lower()):
            return ["".join(map(self.symbols.__getitem__, piece)) for piece in plain.groups() if piece], 0
        parts = self.special.split(word)
        split, normal = self.tokenizer.pre_tokenizer.pre_tokenize_str, self.tokenizer.normalizer.normalize_str
        return [piece for part in parts[::2] if part for piece, _ in split(normal(part))], len(parts) // 2


class WordMemo(dict):
    """Remembers a function's result for each distinct word, up to ``limit`` words."""

    def __init__(self, function, limit: int = MAX_WORDS):
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, word: str):
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.function(word)
        return value
