"""Token counts of texts by a compiled finite-state transducer.

Words go through a deterministic transducer whose transitions carry the
number of tokens they add (``transducer``). What a chunk of text does is then
a small map: it ends the word that runs into it, adds a known count, and
leaves a word unfinished. Such maps compose in any grouping, so the chunks of
a long text are counted in parallel and joined pairwise, as in a prefix scan.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyrocast.llm.transducer import CountingTransducer
from pyrocast.llm.vocabulary import UNICODE_SPACES, Vocabulary, WordMemo, split_words

# Characters of a text that one task counts at a time.
CHUNK_CHARS = 1 << 20
MAP_TYPE = "gap boolean, head string, count long, tail string"


@lru_cache(maxsize=1)
def word_counter(tokenizer: str) -> WordMemo:
    """Token counts of words, remembered by this process."""
    vocabulary = Vocabulary(tokenizer)
    transducer = CountingTransducer(vocabulary.tokens, vocabulary.merges, vocabulary.end_mark)

    def count(word: str) -> int:
        pieces, special = vocabulary.pieces(word)
        return special + sum(map(transducer.count, pieces))

    return WordMemo(count)


class ChunkMap(NamedTuple):
    """What a chunk does to the word that runs into it; ``head`` is the whole chunk if it has no gap."""

    gap: bool
    head: str
    count: int
    tail: str


def chunk_map(text: str, counts) -> ChunkMap:
    parts = UNICODE_SPACES.split(text)
    if len(parts) == 1:
        return ChunkMap(False, text, 0, "")
    return ChunkMap(True, parts[0], sum(counts[word] for word in parts[1:-1] if word), parts[-1])


def compose(left: ChunkMap, right: ChunkMap, counts) -> ChunkMap:
    """The map of two neighbouring chunks."""
    if not left.gap:
        return ChunkMap(right.gap, left.head + right.head, right.count, right.tail)
    if not right.gap:
        return ChunkMap(True, left.head, left.count, left.tail + right.head)
    middle = left.tail + right.head
    return ChunkMap(True, left.head, left.count + right.count + (counts[middle] if middle else 0), right.tail)


def total(maps: list[ChunkMap], counts) -> int:
    """Tokens of a text from the maps of its chunks, joined pairwise."""
    while len(maps) > 1:
        maps = [compose(*maps[i:i + 2], counts) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
    return sum([m.count + sum(counts[word] for word in (m.head, m.tail) if word) for m in maps])


def _text_counts(tokenizer: str):
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counts = word_counter(tokenizer)
        return pd.Series([sum(map(counts.__getitem__, split_words(text))) for text in texts], dtype="int64")

    return count


def _chunk_maps(tokenizer: str):
    @F.pandas_udf(MAP_TYPE)
    def maps(chunks: pd.Series) -> pd.DataFrame:
        counts = word_counter(tokenizer)
        return pd.DataFrame([chunk_map(text, counts) for text in chunks], columns=ChunkMap._fields)

    return maps


def _composed(tokenizer: str):
    @F.pandas_udf("long")
    def count(chunks: pd.Series) -> pd.Series:
        counts = word_counter(tokenizer)
        return pd.Series([total([ChunkMap(*(m["map"][k] for k in ChunkMap._fields)) for m in maps], counts)
                          for maps in chunks], dtype="int64")

    return count


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048, id_column: str = "doc_id",
                 text_column: str = "text", chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Bytes and tokens of every text: (doc_id, n_bytes, n_tokens, over_limit).

    ``tokenizer`` is the path of a tokenizer file, readable on every worker.
    Counts equal the tokenizer library's without added begin or end tokens.
    A null text is empty and has no tokens. Every input row gives one row,
    so repeated rows and null ids stay; other columns are ignored.
    """
    def result(count: Column) -> list[Column]:
        return ["doc_id", "n_bytes", count.alias("n_tokens")]

    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    texts = texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text")
    whole = texts.where(F.length("text") <= chunk_chars).select(*result(_text_counts(tokenizer)("text")))

    cuts = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / chunk_chars).cast("int"))
    chunks = (texts.where(F.length("text") > chunk_chars)
              .withColumn("row", F.monotonically_increasing_id())
              .select("row", "doc_id", "n_bytes", F.posexplode(F.transform(
                  cuts, lambda i: F.substring(F.col("text"), i * chunk_chars + 1, F.lit(chunk_chars)))))
              .repartition("row", "pos")
              .select("row", "doc_id", "n_bytes", "pos", _chunk_maps(tokenizer)("col").alias("map")))
    joined = (chunks.groupBy("row", "doc_id", "n_bytes")
              .agg(F.sort_array(F.collect_list(F.struct("pos", "map"))).alias("maps"))
              .select(*result(_composed(tokenizer)("maps"))))
    return whole.unionByName(joined).withColumn("over_limit", F.col("n_tokens") > limit)
