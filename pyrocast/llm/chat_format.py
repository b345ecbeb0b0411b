"""Chat formatting on tokens: segments encoded one by one between reserved ids.

A conversation reads ``<s>[INST]role[/INST]text</s>`` turn by turn. The four
control strings have ids of their own behind the vocabulary, so no text can
produce them; where a text spells one out, a backslash behind its first
character keeps the written form apart as well. Masks follow from running
sums of segment lengths.
"""

from __future__ import annotations

import base64
import hashlib
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CONTROLS = ("<s>", "[INST]", "[/INST]", "</s>")
_SPELLED = re.compile(r"([<\[])(\\*)(/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\])")
#: How the vocabulary's makers split text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TURN = "ids binary, n_ids long, loss_start long, loss_end long, n_chars long"
DIGEST = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
          "formatted_chars long, n_ids long, loss_ids long")


@lru_cache(maxsize=1)
def encoding(ranks_file: str) -> tiktoken.Encoding:
    with open(ranks_file, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=ranks,
                             special_tokens={name: len(ranks) + 1 + i for i, name in enumerate(CONTROLS)})


def escape(text: str) -> str:
    """``text`` without any control string; ``unescape`` restores it."""
    return _SPELLED.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def _encoder(ranks_file: str):
    def encode(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        codec = encoding(ranks_file)
        begin, role_at, text_at, end = (codec.encode_single_token(name) for name in CONTROLS)
        rows = []
        for role, text in zip(roles, texts):
            role_text, content = escape(role), escape(text)
            segments = [[begin, role_at], codec.encode_ordinary(role_text), [text_at], codec.encode_ordinary(content), [end]]
            ends = np.cumsum([len(segment) for segment in segments])
            loss = (int(ends[2]), int(ends[3])) if role == "assistant" else (0, 0)
            ids = np.concatenate([np.array(segment, "<u4") for segment in segments])
            rows.append((ids.tobytes(), len(ids), *loss, len(role_text) + len(content) + sum(map(len, CONTROLS))))
        return pd.DataFrame(rows, columns=["ids", "n_ids", "loss_start", "loss_end", "n_chars"])

    return encode


def format_conversations(turns: DataFrame, ranks_file: str) -> DataFrame:
    """Formats every turn: (conv_id, turn, position, start, ids, n_ids, loss_start, loss_end, n_chars).

    ``ids`` are little-endian 32-bit numbers; ``start`` is where they begin in
    the conversation, and the loss mask covers loss_start to loss_end there.
    Turns are ordered by turn, role and text. Null roles and texts are empty,
    rows without conv_id form one conversation, repeated rows are turns of
    their own, other columns are ignored.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    coded = rows.withColumn("coded", F.pandas_udf(_encoder(ranks_file), TURN)("role", "text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    start = F.sum("coded.n_ids").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("coded.n_ids")
    return coded.select("conv_id", "turn", F.row_number().over(order).alias("position"), start.alias("start"), "coded.ids", "coded.n_ids",
                        (start + F.col("coded.loss_start")).alias("loss_start"),
                        (start + F.col("coded.loss_end")).alias("loss_end"), "coded.n_chars")


class _Reader:
    """Reads one conversation back from its ids, a turn at a time."""

    def __init__(self, conv_id):
        self.row = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0, 0]

    def add(self, codec, start, ids, loss_start, loss_end, n_chars) -> None:
        ids = np.frombuffer(ids, "<u4")
        text_at = codec.encode_single_token("[/INST]")
        cut = int(np.flatnonzero(ids == text_at)[0])
        role, text = (unescape(codec.decode(part.tolist())) for part in (ids[2:cut], ids[cut + 1:-1]))
        loss = unescape(codec.decode(ids[loss_start - start:loss_end - start].tolist()))
        self.row[1] += 1
        self.row[2].update(f"{role}\n{text}\n".encode())
        self.row[3] += len(loss)
        self.row[4].update(loss.encode())
        self.row[5] += n_chars
        self.row[6] += len(ids)
        self.row[7] += loss_end - loss_start

    def result(self) -> tuple:
        return tuple(x.hexdigest() if hasattr(x, "hexdigest") else x for x in self.row)


def conversation_digests(formatted: DataFrame, ranks_file: str) -> DataFrame:
    """Each conversation as read back from its ids, with digests of its turns and of the text under the loss mask.

    A conversation streams through one task turn by turn; none is held as a whole."""

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        names = [field.split()[0] for field in DIGEST.split(", ")]
        types = [pa.string() if "sha256" in name else pa.int64() for name in names]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    def read(batches):
        codec, reader = encoding(ranks_file), None
        for part in batches:
            done = []
            for conv_id, *turn in zip(*(column.to_pylist() for column in part.columns)):
                if reader is None or reader.row[0] != conv_id:
                    done += [reader.result()] if reader else []
                    reader = _Reader(conv_id)
                reader.add(codec, *turn)
            if done:
                yield batch(done)
        if reader:
            yield batch([reader.result()])

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position")
            .select("conv_id", "start", "ids", "loss_start", "loss_end", "n_chars").mapInArrow(read, DIGEST))
