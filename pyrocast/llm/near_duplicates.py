"""Near-duplicate documents: circulant MinHash, banding, and exact Jaccard on full shingle sets.

Texts with equal sets form one class first, so copies cost nothing later.
Classes that share a band key are compared with the smallest class of that
key; once components are known, only pairs that would join two of them are
still compared. That finds every link that matters for the components
without comparing all members of a large group with each other.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyrocast.llm.banding import MEMBERS, SIGNED, list_array, set_key, signed, similar_components
from pyrocast.sources.stored import stored
from pyrocast.llm.words import hash_words, shingles

WIDTH = 5
THRESHOLD = 85  # percent of the union
# How often a pair at the threshold may share no band.
MISSED = 1 / 300_000
MOST_BANDS, MOST_ROWS = 42, 8
PARITY_BITS = 512


def bands_for(threshold: int) -> tuple[int, int]:
    """Bands and their rows: the widest bands of which few are enough to find pairs at the threshold."""
    for rows in range(MOST_ROWS, 0, -1):
        shared = min((threshold / 100) ** rows, 0.999)
        bands = math.ceil(math.log(MISSED) / math.log(1 - shared))
        if bands <= MOST_BANDS:
            break
    return bands, rows


def shingle_sets(texts, width: int = WIDTH) -> list[np.ndarray]:
    """The set of each text as sorted hashes of its shingles."""
    words = hash_words(texts)
    return [np.unique(shingles(words.hashes[a:b], width)) for a, b in zip(words.bounds, words.bounds[1:])]


def _sign(bands: int, rows: int):
    def sign(batches):
        for batch in batches:
            columns = signed(shingle_sets(batch.column(1)), bands, rows, PARITY_BITS)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *columns],
                                             names=["doc_id", "text_digest", "size", "key", "bands", "sketch", "parity"])

    return sign


def _members(batches):
    for batch in batches:
        sets = shingle_sets(batch.column(1))
        yield pa.RecordBatch.from_arrays([pa.array([set_key(s) for s in sets], pa.binary()), list_array(sets)],
                                         names=["key", "members"])


def group_documents(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Every document's group: (doc_id, n_shingles, component_id, kept, text_digest).

    Documents are linked when their sets of five-word shingles overlap by at
    least ``threshold`` percent of their union; groups are what links connect.
    ``component_id`` is the smallest doc_id of the group and only that document
    is ``kept``. Documents without words, null texts included, stand alone.
    Different texts under one id each have their own group; of these rows a group
    keeps those with its smallest id. A row without id belongs to
    the group of an equal text, if there is one, and is not kept then.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    n_bands, band_rows = bands_for(threshold)
    rows = stored(docs.withColumn("text_digest", F.xxhash64("text")).mapInArrow(_sign(n_bands, band_rows), f"doc_id long, text_digest long, {SIGNED}"), "signatures")
    classes = stored(rows.where("key is not null and doc_id is not null").groupBy("key")
                     .agg(F.min("doc_id").alias("doc_id"), *[F.any_value(c).alias(c) for c in ("size", "bands", "sketch", "parity")]), "classes")
    names = classes.select("key", "doc_id")

    def members_of(keys: DataFrame) -> DataFrame:
        ids = names.join(keys, "key").select("doc_id").distinct()
        return docs.join(ids, "doc_id", "left_semi").select("doc_id", "text").mapInArrow(_members, MEMBERS)

    roots = similar_components(classes, members_of, threshold, n_bands * band_rows, PARITY_BITS)
    grouped = names.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    smallest = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = grouped.join(smallest, "root").select("key", "component_id")
    return (rows.select("doc_id", "text_digest", F.col("size").alias("n_shingles"), "key").join(groups, "key", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_digest"))


def drop_near_duplicates(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest doc_id.

    Rows are told apart by id and text, so a clean text stays when another text
    under its id is a copy. Rows without an id stay."""
    verdicts = group_documents(docs, threshold)
    dropped = verdicts.where(~F.col("kept") & F.col("doc_id").isNotNull()).select(
        F.col("doc_id").alias("dropped_id"), "text_digest").distinct().alias("dropped")
    same = (docs["doc_id"].cast("long") == F.col("dropped.dropped_id")) & (F.xxhash64(docs["text"]) == F.col("dropped.text_digest"))
    return docs.join(dropped, same, "left_anti")
