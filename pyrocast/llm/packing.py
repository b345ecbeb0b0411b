"""Best-fit packing of tokenized documents into sequences of fixed length.

Only a histogram of piece lengths, never more rows than the sequence length,
is planned. The plan puts pieces longest first where the least space stays
free, for all pieces of a length at once: its rows say "the pieces ranked
17 to 90 of length 300 go to sequences 5 to 78 at offset 3100". Every piece
then finds its place by its length and its rank within the length.
"""

from __future__ import annotations

import zlib
from array import array
from bisect import bisect_left, insort
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyrocast.sources.stored import stored
from pyrocast.llm.vocabulary import Vocabulary, WordMemo, split_words

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
# Parts into which the pieces of one length are dealt to be ranked in parallel.
RANK_PARTS = 64


@lru_cache(maxsize=1)
def word_ids(tokenizer: str) -> WordMemo:
    """Token ids of words as packed 32-bit numbers, remembered by this process."""
    vocabulary = Vocabulary(tokenizer)
    encode, model = vocabulary.tokenizer.encode, vocabulary.tokenizer.model
    pieces = WordMemo(lambda piece: array("I", [token.id for token in model.tokenize(piece)]).tobytes(), 400_000)

    def ids(word: str) -> bytes:
        parts, special = vocabulary.pieces(word)
        if special:
            return array("I", encode(word, add_special_tokens=False).ids).tobytes()
        return b"".join(map(pieces.__getitem__, parts))

    words = WordMemo(ids)
    words.pieces = pieces
    return words


def forget_words(tokenizer: str) -> None:
    """Frees the remembered words, since an idle process keeps its memory while other jobs run."""
    known = word_ids(tokenizer)
    known.clear()
    known.pieces.clear()


def document_ids(text: str | None, tokenizer: str, end_id: int) -> bytes:
    """Packed token ids of a text and the closing id."""
    return b"".join(map(word_ids(tokenizer).__getitem__, split_words(text))) + end_id.to_bytes(4, "little")


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 1) -> DataFrame:
    """Each document's pieces of at most ``capacity`` tokens, without the tokens themselves."""

    def cut(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = memoryview(document_ids(text.as_py(), tokenizer, end_id))
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows) if rows else [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])
        forget_words(tokenizer)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def plan_sequences(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing over counts.

    Rows (length, first rank, count, first sequence, offset): that many pieces
    of the length, by rank, go one each to that many sequences, from the first on.
    """
    rows, sequences = [], 0
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free space: runs of sequences
    spaces: list[int] = []
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                free = spaces[at]
                first, count = room[free].pop()
                if not room[free]:
                    spaces.pop(at)
            else:
                free, first, count = capacity, sequences, -(-left // (capacity // length))
                sequences += count
            each = min(free // length, left)  # a sequence just filled stays the best fit while it has room
            used = min(count, left // each)
            for k in range(each):
                rows.append((length, rank, used, first, capacity - free + k * length))
                rank += used
            left -= used * each
            for space, run in ((free - each * length, (first, used)), (free, (first + used, count - used))):
                if space and run[1]:
                    if not room[space]:
                        insort(spaces, space)
                    room[space].append(run)
    return np.array(rows, np.int64).reshape(-1, 5)


def rank_within_length(pieces: DataFrame, parts: int = RANK_PARTS) -> DataFrame:
    """Adds ``rank``, from 0 within each length, without gathering a length in one task."""
    order = ["doc_id", "piece", "start", "ids_crc32"]
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)).cast("int"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("length", "part").count()
              .select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy(*order)) - 1
    # At most capacity x parts rows, whatever the number of documents.
    return (dealt.withColumn("within", within).join(F.broadcast(starts), ["length", "part"])
            .withColumn("rank", F.col("before") + F.col("within")).drop("part", "before", "within"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Places all documents in sequences of at most ``capacity`` tokens.

    One row per piece: (doc_id, piece, start, length, ids_crc32, sequence_id,
    offset). Only documents longer than a sequence are cut. A null text is
    empty: its piece holds the closing id alone. Repeated rows are packed as
    often as they occur; other columns are ignored.
    """
    pieces = stored(cut_documents(docs, tokenizer, capacity, end_id), "pieces")
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(histogram, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    shared = docs.sparkSession.sparkContext.broadcast(plan)  # bounded by the capacity

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        slots = shared.value
        key = (slots[:, 0] << 44) + slots[:, 1]
        at = np.searchsorted(key, (length.to_numpy() << 44) + rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": slots[at, 3] + rank.to_numpy() - slots[at, 1], "offset": slots[at, 4]})

    return (rank_within_length(pieces).withColumn("slot", place("length", "rank"))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "slot.sequence_id", "slot.offset"))
