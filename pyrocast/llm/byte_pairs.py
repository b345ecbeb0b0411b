"""Fast encoding with a byte-level byte-pair tokenizer file."""

from __future__ import annotations

import json
from functools import lru_cache

import tiktoken

# How byte-level tokenizer files of this kind cut a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in such a file: printable bytes stand for themselves."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a byte-level tokenizer file whose ids follow its merges.

    Ids are those of the ``tokenizers`` library; special strings inside a text
    become their own ids when ``allowed_special="all"``."""
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    special = {token["content"]: token["id"] for token in parts["added_tokens"]}
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in parts["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
