"""Removal of passages that repeat across documents, paragraph by paragraph.

Paragraphs are lines; neighbouring short lines count as one. Equal ones form
a class; classes that collide in a MinHash band are verified by exact Jaccard
similarity and clustered. The bands are narrow, so that nearly every similar
pair collides, and the verification sorts out the rest.

Long passages are also found where they are only a part of a paragraph or
broken into other lines. Every run of ``PASSAGE`` words picks its smallest
shingle as anchor, so equal runs pick the same one, and only runs whose anchor
occurs in several documents are compared word by word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyrocast.llm.banding import MEMBERS, SIGNED, list_array, set_key, signed, similar_components
from pyrocast.sources.stored import stored
from pyrocast.llm.words import hash_words, shingles, text_bytes

WIDTH = 5
THRESHOLD = 80
# A pair at the threshold shares no band once in 3,000 times.
BANDS, ROWS = 20, 5
PARITY_BITS = 128
# Shorter paragraphs are headings and phrases that different texts may share.
MIN_WORDS = 10
# Runs of so many words are removed wherever they stand.
PASSAGE = 50
ANCHOR = 8


def _paragraphs(texts, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Of all long enough paragraphs: the text's place, the first line's number, the first word, the words and the set."""
    data, offsets = text_bytes(texts)
    words = hash_words(texts)
    breaks = np.flatnonzero(data == ord("\n"))
    lines = np.union1d(offsets[:-1], breaks + 1)  # where lines start; empty texts share theirs with the next
    at = np.searchsorted(words.starts, np.append(lines, len(data)))
    size = np.diff(at)
    alone = (size >= min_words) | np.isin(lines, offsets[:-1])
    alone[1:] |= (size[:-1] >= min_words) | (size[:-1] == 0)  # other lines continue the short one before them
    lines, at = lines[alone], np.append(at[:-1][alone], at[-1])
    long = np.flatnonzero(np.diff(at) >= min_words)
    text = np.searchsorted(offsets, lines[long], side="right") - 1
    number = np.searchsorted(breaks, lines[long]) - np.searchsorted(breaks, offsets[text])
    return text, number, at[long] - words.bounds[text], np.diff(at)[long], [np.unique(shingles(words.hashes[at[i]:at[i + 1]], WIDTH)) for i in long]


def _sign(min_words: int):
    def sign(batches):
        for batch in batches:
            text, number, first, n_words, sets = _paragraphs(batch.column(1), min_words)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(text)), pa.array(number, pa.int64()), pa.array(first, pa.int64()), pa.array(n_words, pa.int64()),
                 *signed(sets, BANDS, ROWS, PARITY_BITS)],
                names=["doc_id", "paragraph", "first_word", "n_words", "size", "key", "bands", "sketch", "parity"])

    return sign


def _members(min_words: int):
    def members(batches):
        for batch in batches:
            sets = _paragraphs(batch.column(1), min_words)[4]
            yield pa.RecordBatch.from_arrays([pa.array([set_key(s) for s in sets], pa.binary()), list_array(sets)],
                                             names=["key", "members"])

    return members


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[:len(values) - rest], values[rest:])


def _anchors(batches):
    """Neighbouring runs with the same anchor as one row: the first one's first word and how many there are."""
    for batch in batches:
        words = hash_words(batch.column(1))
        text = np.repeat(np.arange(len(batch)), np.diff(words.bounds))
        at = np.flatnonzero(text[:-PASSAGE + 1] == text[PASSAGE - 1:])  # runs within one text
        anchor = _least(shingles(words.hashes, ANCHOR), PASSAGE - ANCHOR + 1)[at] if len(at) else words.hashes[:0]
        new = np.flatnonzero(np.append(True, (np.diff(anchor) != 0) | (np.diff(text[at]) != 0))[:len(at)])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(text[at[new]])), pa.array(anchor[new].view(np.int64)),
             pa.array(at[new] - words.bounds[text[at[new]]]), pa.array(np.diff(np.append(new, len(at))))],
            names=["doc_id", "anchor", "first_word", "runs"])


def _runs(batches):
    """A hash of every run of words that the row's spans ask for, with its first word and that word's line."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        words = hash_words(batch.column(1))
        breaks = np.flatnonzero(data == ord("\n"))
        places, texts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i, spans in enumerate(batch.column(2)):
            wanted = np.unique(np.concatenate([np.arange(s["first_word"], s["first_word"] + s["runs"]) for s in spans.as_py()]))
            places.append(wanted[wanted <= words.bounds[i + 1] - words.bounds[i] - PASSAGE] + words.bounds[i])
            texts.append(np.full(len(places[-1]), i))
        at, text = np.concatenate(places), np.concatenate(texts)
        run = shingles(words.hashes, PASSAGE)[at]
        line = np.searchsorted(breaks, words.starts[at]) - np.searchsorted(breaks, offsets[text])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(text)), pa.array(run.view(np.int64)), pa.array(at - words.bounds[text]), pa.array(line)],
            names=["doc_id", "run", "first_word", "paragraph"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Stretches of words whose every run of ``PASSAGE`` words is in an earlier document too.

    Columns as in ``repeated_paragraphs``; the kept place is that of the stretch's first run."""
    anchors = stored(docs.mapInArrow(_anchors, "doc_id long, anchor long, first_word long, runs long"), "anchors")
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low <> high")
    spans = anchors.join(shared, "anchor").groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "runs")).alias("spans"))
    runs = stored(docs.join(spans, "doc_id").select("doc_id", "text", "spans")
                  .mapInArrow(_runs, "doc_id long, run long, first_word long, paragraph long"), "runs")
    first = (runs.groupBy("run").agg(F.min(F.struct("doc_id", "paragraph")).alias("kept"), F.max("doc_id").alias("last"))
             .where("kept.doc_id <> last").drop("last"))
    later = runs.join(first, "run").where("doc_id <> kept.doc_id").dropDuplicates(["doc_id", "first_word"])
    order = Window.partitionBy("doc_id").orderBy("first_word")
    apart = F.col("first_word") > F.lag("first_word", 1, -PASSAGE - 1).over(order) + PASSAGE
    return (later.withColumn("apart", apart.cast("long")).withColumn("stretch", F.sum("apart").over(order))
            .groupBy("doc_id", "stretch").agg(
                F.min("paragraph").alias("paragraph"), F.min("first_word").alias("first_word"),
                (F.max("first_word") - F.min("first_word") + PASSAGE).alias("n_words"), F.min_by("kept", "first_word").alias("kept"))
            .select("doc_id", "paragraph", "first_word", "n_words", F.col("kept.doc_id").alias("kept_doc_id"),
                    F.col("kept.paragraph").alias("kept_paragraph")))


def repeated_paragraphs(docs: DataFrame, threshold: int = THRESHOLD, min_words: int = MIN_WORDS) -> DataFrame:
    """What to remove: (doc_id, paragraph, first_word, n_words, kept_doc_id, kept_paragraph).

    Each group of similar paragraphs keeps its first one by doc_id and line
    number (from 0); all others are listed. Passages that an earlier document
    has too are listed as well, with the line they start in; they may overlap
    listed paragraphs. ``first_word`` counts the document's words from 0. Null and empty texts have no
    paragraphs, rows without id are left alone, and of rows repeated under one
    id every paragraph is listed that is not at the kept place.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = stored(docs.mapInArrow(_sign(min_words), f"doc_id long, paragraph long, first_word long, n_words long, {SIGNED}"), "paragraphs")
    place = F.struct("doc_id", "paragraph")
    classes = stored(rows.groupBy("key").agg(F.min(place).alias("place"), *[F.any_value(c).alias(c) for c in ("size", "bands", "sketch", "parity")]), "classes")
    names = classes.select("key", "place")

    def members_of(keys: DataFrame) -> DataFrame:
        ids = names.join(keys, "key").select("place.doc_id").distinct()
        return docs.join(ids, "doc_id", "left_semi").select("doc_id", "text").mapInArrow(_members(min_words), MEMBERS)

    roots = similar_components(classes, members_of, threshold, BANDS * ROWS, PARITY_BITS)
    grouped = names.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    first = grouped.groupBy("root").agg(F.min("place").alias("kept"))
    kept = grouped.join(first, "root").select("key", "kept")
    similar = (rows.select("doc_id", "paragraph", "first_word", "n_words", "key").join(kept, "key").where(place != F.col("kept"))
               .select("doc_id", "paragraph", "first_word", "n_words", F.col("kept.doc_id").alias("kept_doc_id"),
                       F.col("kept.paragraph").alias("kept_paragraph")))
    return similar.unionByName(repeated_passages(docs))
