"""Benchmark decontamination: finds and removes test items that occur in training texts.

The items' words form a suffix automaton. Each text streams through it while
the length of the longest matching run is tracked; words inside a run that
holds a whole window of an item are hits.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyrocast.llm.columns import unused_name
from pyrocast.llm.automaton import SuffixAutomaton
from pyrocast.sources.stored import stored
from pyrocast.llm.words import PUNCTUATION, hash_words

# Words of benchmark items in one automaton; a larger benchmark is matched in several passes.
BLOCK_WORDS = 100_000
SPANS = "array<struct<word:long,words:long,start:long,end:long>>"
MATCH = f"n_words long, longest long, items array<string>, spans {SPANS}"


class Benchmark(NamedTuple):
    vocabulary: np.ndarray
    automaton: SuffixAutomaton

    @classmethod
    def of(cls, ids: list, texts: list, width: int) -> Benchmark:
        words = hash_words(pa.array(texts, pa.string()), PUNCTUATION)
        vocabulary, numbers = np.unique(words.hashes, return_inverse=True)
        return cls(vocabulary, SuffixAutomaton(
            [(key, numbers[a:b].tolist()) for key, a, b in zip(ids, words.bounds, words.bounds[1:])], width))


def _runs(known: np.ndarray, bounds: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of known words, cut where texts end, that are long enough for a window."""
    edge = np.zeros(len(known) + 1, bool)
    edge[bounds] = True
    starts = known & (edge[:-1] | ~np.concatenate(([False], known[:-1])))
    ends = known & (edge[1:] | ~np.concatenate((known[1:], [False])))
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    long = ends - starts >= shortest
    return starts[long], ends[long]


def find_spans(texts, benchmark: Benchmark) -> pd.DataFrame:
    """Matches of each text with the columns of ``MATCH``; spans count words and bytes."""
    vocabulary, automaton = benchmark
    words = hash_words(texts, PUNCTUATION)
    numbers = np.minimum(np.searchsorted(vocabulary, words.hashes), max(len(vocabulary) - 1, 0))
    known = vocabulary[numbers] == words.hashes if len(vocabulary) else np.zeros(len(words.hashes), bool)
    n = len(words.bounds) - 1
    hit = np.zeros(len(known), bool)
    items, longest = [set() for _ in range(n)], [0] * n
    starts, ends = _runs(known, words.bounds, automaton.shortest)
    owners = np.searchsorted(words.bounds, starts, side="right") - 1
    for start, end, owner in zip(starts.tolist(), ends.tolist(), owners.tolist()):
        found, length = automaton.scan(numbers[start:end].tolist(), hit[start:end])
        items[owner] |= found
        longest[owner] = max(longest[owner], length)
    spans = [[] for _ in range(n)]
    starts, ends = _runs(hit, words.bounds, 1)
    owners = np.searchsorted(words.bounds, starts, side="right") - 1
    origin = np.concatenate(([0], np.cumsum(_lengths(texts))))
    for start, end, owner in zip(starts.tolist(), ends.tolist(), owners.tolist()):
        spans[owner].append({"word": start - int(words.bounds[owner]), "words": end - start,
                             "start": int(words.starts[start] - origin[owner]),
                             "end": int(words.ends[end - 1] - origin[owner])})
    return pd.DataFrame({"n_words": np.diff(words.bounds), "longest": longest,
                         "items": [sorted(str(i) for i in found if i is not None) for found in items], "spans": spans})


def _lengths(texts) -> np.ndarray:
    return pc.binary_length(texts.cast(pa.large_binary())).fill_null(0).to_numpy(zero_copy_only=False)


def _matcher(benchmark):
    @F.pandas_udf(MATCH)
    def match(texts: pd.Series) -> pd.DataFrame:
        return find_spans(pa.array(texts, pa.large_string()), benchmark.value)

    return match.asNondeterministic()  # else a filter on the result runs it twice


def _merged(matches: pd.Series) -> pd.DataFrame:
    """One match from those of several parts of the benchmark."""
    rows = []
    for parts in matches:
        spans: list[dict] = []
        for span in sorted((dict(s) for part in parts for s in part["spans"]), key=lambda s: s["word"]):
            if spans and span["word"] <= spans[-1]["word"] + spans[-1]["words"]:
                more = span["word"] + span["words"] - spans[-1]["word"]
                spans[-1] |= {"words": max(spans[-1]["words"], more), "end": max(spans[-1]["end"], span["end"])}
            else:
                spans.append(span)
        rows.append((parts[0]["n_words"], max(part["longest"] for part in parts),
                     sorted({item for part in parts for item in part["items"]}), spans))
    return pd.DataFrame(rows, columns=["n_words", "longest", "items", "spans"])


def match_benchmark(docs: DataFrame, benchmark: DataFrame, width: int = 10, text_column: str = "text",
                    block_words: int = BLOCK_WORDS, into: str = "benchmark_match") -> DataFrame:
    """Adds the column ``into``: a struct of n_words, longest, items and spans.

    ``benchmark`` has item_id and text. Items without words match nothing;
    items without an id produce hits but are not listed; rows repeated under
    one id are one item. A null text has no words. All columns of ``docs``
    stay; one that is called like ``into`` is replaced.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.size(F.split("text", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")))).first()[0] or 0
    blocks = max(1, -(-size // block_words))
    if blocks == 1:
        return docs.withColumn(into, _match_block(items, width)(text_column))
    parts = [f"{into}_{i}" for i in range(blocks)]
    for i, part in enumerate(parts):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i)
        docs = stored(docs.withColumn(part, _match_block(block, width)(text_column)), "benchmark-matches")
    return docs.withColumn(into, F.pandas_udf(_merged, MATCH)(F.array(*parts))).drop(*parts)


def _match_block(items: DataFrame, width: int):
    """The matching function of items that fit one automaton."""
    rows = items.collect()
    built = Benchmark.of([row["item_id"] for row in rows], [row["text"] for row in rows], width)
    return _matcher(items.sparkSession.sparkContext.broadcast(built))


def hit_words(match: str) -> Column:
    return F.aggregate(f"{match}.spans", F.lit(0).cast("long"), lambda total, span: total + span["words"])


def contamination_report(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Per document: (doc_id, n_words, n_hit, n_items, items_sha256, contaminated, longest_match)."""
    matched = match_benchmark(docs.select("doc_id", "text"), benchmark, width).withColumn("n_hit", hit_words("benchmark_match"))
    items = F.col("benchmark_match.items")
    return matched.select(
        "doc_id", "benchmark_match.n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort(items)), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.col("benchmark_match.longest").alias("longest_match"))


def _cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Texts without the given byte spans."""
    out = []
    for text, holes in zip(texts, spans):
        data, kept, at = text.encode(), [], 0
        for hole in holes:
            kept.append(data[at:hole["start"]])
            at = hole["end"]
        out.append(b"".join([*kept, data[at:]]).decode())
    return pd.Series(out, dtype=object)


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, width: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages.

    Passages are cut out of the text. A document is dropped when they make up
    more than ``max_coverage`` of its words. Other documents stay as they are,
    those without text included; n_chars, if there, follows the text.
    """
    columns, match = docs.columns, unused_name(docs, "benchmark_match")
    matched = match_benchmark(docs, benchmark, width, into=match)
    hits, words = hit_words(match), F.col(f"{match}.n_words")
    kept = matched.where(hits <= max_coverage * words)
    touched = F.size(f"{match}.spans") > 0
    cut = kept.withColumn("text", F.when(touched, F.pandas_udf(_cut, "string")(F.coalesce("text", F.lit("")), f"{match}.spans"))
                          .otherwise(F.col("text")))
    if "n_chars" in columns:
        cut = cut.withColumn("n_chars", F.when(touched, F.length("text").cast(docs.schema["n_chars"].dataType))
                             .otherwise(F.col("n_chars")))
    return cut.select(*columns)
