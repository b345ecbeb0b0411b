"""Spelling variants: rare words that are one edit from a more frequent one.

Words are counted over all texts, then searched for neighbours. A small tree,
planned from a bounded sample of words, deals each word to a cell of words
with similar letter counts, and as a query to the few neighbouring cells that
can hold words one edit away. Inside a cell a k-d tree does the same again.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyrocast.llm.letter_tree import Node, near_pairs, plan_cells, vectors, visit
from pyrocast.sources.stored import stored

#: Runs of the letters of Western European alphabets, with the two signs among them.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")

# Words that plan the cells, at most; words a cell holds on average while the sample allows it.
SAMPLE, CELL_WORDS, SAMPLED_IN_CELL = 1 << 18, 8192, 16
DEALT = "cell long, query boolean, length int, word string, n long"
FOUND = "word string, near string, near_n long, n_near long"


def _words(thinning: int):
    def count(batches):
        for batch in batches:
            total: Counter[str] = Counter()
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                before = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                runs = LETTERS.findall((text.as_py() or "").encode().lower().decode())  # of bytes: A to Z only
                for run, n in Counter(runs).items():
                    slip = zlib.crc32(run.encode(), before)
                    if thinning and slip % thinning == 0:
                        at = slip % len(run)
                        run = run[:at] + run[at + 1:]
                    total[run] += n
            yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], names=["word", "n"])

    return count


def count_words(docs: DataFrame, min_length: int = 5, min_count: int = 3, slips: int = 97) -> DataFrame:
    """Words of at least ``min_length`` letters found ``min_count`` times: (word, n).

    ``slips`` adds misspellings that can be repeated exactly: in one of so many
    pairs of document and word the word loses a letter; 0 adds none."""
    counted = docs.select("doc_id", F.col("text").cast("string")).mapInArrow(_words(slips), "word string, n long")
    return counted.where(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def plan_trees(words: DataFrame) -> dict[int, Node | int]:
    """A tree of cells for each length among the words; cells are numbered through."""
    total = words.count()
    sample = [row.word for row in words.select("word").orderBy(F.xxhash64("word"), "word").limit(SAMPLE).collect()]
    by_length: dict[int, list[str]] = {}
    for word in sample:
        by_length.setdefault(len(word), []).append(word)
    trees, first = {}, 0
    for length, some in sorted(by_length.items()):
        cells = max(1, min(len(some) * total // len(sample) // CELL_WORDS, len(some) // SAMPLED_IN_CELL))
        trees[length] = plan_cells(vectors(some, length).few, cells, first)
        first += cells
    return trees


def _deal(trees: dict[int, Node | int]):
    """Each word to its own cell, and as a query to all cells that may hold words one edit away, as long or one letter longer."""

    def deal(batches):
        for batch in batches:
            words = np.array(batch.column(0).to_pylist(), object)
            lengths = np.array([len(word) for word in words], np.int64)
            parts = [(np.zeros(0, np.int64), 0, False)]
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                few = vectors(words[rows].tolist(), length).few
                for target, query, gains, losses in ((length, False, 0, 0), (length, True, 1, 1), (length + 1, True, 1, 0)):
                    parts += [(rows[at], cell, query) for cell, at in visit(trees.get(target, -target), few, gains, losses)]
            at, sizes = np.concatenate([part[0] for part in parts]), [len(part[0]) for part in parts]
            cells, queries = (np.repeat([part[i] for part in parts], sizes) for i in (1, 2))
            yield pa.RecordBatch.from_arrays(
                [pa.array(cells, pa.int64()), pa.array(queries, pa.bool_()), pa.array(lengths[at], pa.int32()), *batch.take(pa.array(at)).columns],
                names=["cell", "query", "length", "word", "n"])

    return deal


def _search(table: pa.Table) -> pa.Table:
    """Near words inside one cell: for each word how many, and the most frequent."""
    is_query, lengths, counts = (table[name].to_numpy() for name in ("query", "length", "n"))
    words, number = np.unique(np.array(table["word"].to_pylist(), object), return_inverse=True)  # numbered in order
    amount = np.zeros(len(words), np.int64)
    amount[number] = counts
    points, pairs = number[~is_query], [(np.zeros(0, np.int64),) * 2]
    if len(points):
        length = len(words[points[0]])
        home = vectors(words[points].tolist(), length)
        for other in (length - 1, length):
            queries = number[is_query & (lengths == other)]
            p, q = near_pairs(home, vectors(words[queries].tolist(), other))
            p, q = points[p], queries[q]
            # Words of one length are both points and queries: one of the two finds is enough.
            once = (p < q) | (other < length)
            pairs.append((p[once], q[once]))
    a, b = (np.concatenate(side) for side in zip(*pairs))
    word, near = np.concatenate((a, b)), np.concatenate((b, a))
    order = np.lexsort((near, -amount[near], word))
    word, near = word[order], near[order]
    word, first, n_near = np.unique(word, return_index=True, return_counts=True)
    best = near[first]
    return pa.table({"word": pa.array(words[word], pa.string()), "near": pa.array(words[best], pa.string()),
                     "near_n": pa.array(amount[best], pa.int64()), "n_near": pa.array(n_near, pa.int64())})


def near_words(words: DataFrame) -> DataFrame:
    """For each of ``words`` (word, n) that has any: the most frequent word one edit away, its n, and how many there are."""
    found = (words.select("word", "n").mapInArrow(_deal(plan_trees(words)), DEALT).groupBy("cell").applyInArrow(_search, FOUND))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n"))
    return found.groupBy("word").agg(best.alias("best"), F.sum("n_near").alias("n_near")).select("word", "best.near", "best.near_n", "n_near")


def follow(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of forms (word, form) that starts at each word ends.

    Steps double each time, so a chain of k forms takes about log2(k) joins."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, ratio: int = 2, slips: int = 97) -> DataFrame:
    """Every word with its more usual spelling: (word, form, root, n, n_near, form_n).

    Words are runs of letters of five code points or more, A to Z lower-cased,
    found three times or more in all texts; ``n`` counts a word. ``n_near``
    words are one inserted, deleted or replaced letter away. The most frequent
    of them (of equals the smallest) is the word's ``form`` if it occurs at
    least ``ratio`` times as often; ``root`` is the last form that following
    forms leads to, or the word itself. See ``count_words`` for ``slips``.

    A null text has no words, repeated rows count each time, and columns other
    than doc_id and text are ignored.
    """
    words = stored(count_words(docs, slips=slips), "words")
    usual = F.col("near_n") >= F.col("n") * ratio
    near = stored(words.join(near_words(words), "word", "left").select(
        "word", F.when(usual, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("near_n")).alias("form_n")), "near-words")
    roots = follow(near.where("form is not null"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
