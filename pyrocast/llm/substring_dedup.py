"""Exact removal of byte strings that occur in an earlier document.

Every window of 50 bytes is represented by the smallest hashed 24-byte
string in it, its anchor, so equal windows share an anchor wherever they
stand. Neighbouring windows with one anchor form a segment. Segments whose
anchor occurs in two documents or more are dealt to shards by anchor; each
shard is sorted into a suffix array, whose common prefixes show equal windows.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyrocast.llm.suffix_array import common_prefixes, suffix_array
from pyrocast.llm.words import scramble

LENGTH = 50
_GRAM = 24
_BLOCK = 1 << 20  # bytes of a text looked at together; positions fit into the low bits of a hash
# Bytes of distinct segments that are sorted together; one anchor's are never parted.
SHARD_BYTES = 1 << 21
_BORDER = 0xFF  # never occurs in UTF-8
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def segments(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first byte and end of every segment; its windows start from the first byte to end - 50."""
    found = []
    data = np.frombuffer(text, np.uint8)
    for low in range(0, len(data) - LENGTH + 1, _BLOCK - LENGTH + 1):
        block = data[low:low + _BLOCK].astype(np.uint64)
        grams = block
        for width in (1, 2, 4, 8, 8):  # hashes of 2, 4, 8, 16 and 24 bytes
            grams = scramble(grams[:-width] * _FACTOR + grams[width:])
        least = (grams & ~np.uint64(_BLOCK - 1)) | np.arange(len(grams), dtype=np.uint64)
        for width in (1, 2, 4, 8, LENGTH - _GRAM + 1 - 16):
            least = np.minimum(least[:-width], least[width:])
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(least)) + 1, [len(least)]))
        anchors = grams[(least[cuts[:-1]] & np.uint64(_BLOCK - 1)).astype(np.int64)]
        found.append((anchors.view(np.int64), low + cuts[:-1], low + cuts[1:] + LENGTH - 1))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def _anchors(batches):
    for batch in batches:
        per_text = [np.unique(segments(text.as_buffer())[0]) if text.is_valid else np.zeros(0, np.int64)
                    for text in batch.column(2).cast(pa.large_binary())]
        owner = pa.array(np.repeat(np.arange(len(per_text)), [len(a) for a in per_text]))
        flat = np.concatenate(per_text) if per_text else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(flat), batch.column(0).take(owner), batch.column(1).take(owner)],
                                         names=["anchor", "doc", "text_hash"])


def _cut_segments(batches):
    for batch in batches:
        rows = []
        for doc, text_hash, text, wanted in zip(*(c.to_pylist() for c in batch.columns[:2]), batch.column(2).cast(pa.large_binary()), batch.column(3)):
            data = text.as_py()
            anchors, starts, ends = segments(data)
            chosen = np.isin(anchors, wanted.values.to_numpy())
            rows += [(a, doc, text_hash, s, data[s:e]) for a, s, e in
                     zip(anchors[chosen].tolist(), starts[chosen].tolist(), ends[chosen].tolist())]
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)],
                                         names=["anchor", "doc", "text_hash", "start", "segment"])


def repeated_windows(parts: list[bytes], docs: np.ndarray) -> list[list[tuple[int, int]]]:
    """For each distinct segment with its first document, the byte ranges that an earlier document has too."""
    sizes = np.array([len(part) for part in parts])
    text = np.frombuffer(bytes([_BORDER]).join(parts) + bytes([_BORDER]), np.uint8)
    starts = np.concatenate(([0], np.cumsum(sizes + 1)))[:-1]
    owner = np.repeat(np.arange(len(parts)), sizes + 1)
    order = suffix_array(text)
    whole = np.arange(len(text)) + LENGTH <= (starts + sizes)[owner]
    joined = (common_prefixes(text, order, LENGTH) >= LENGTH) & whole
    group = np.cumsum(~joined[order])
    own = docs[owner[order]]
    first = np.minimum.reduceat(own, np.flatnonzero(np.diff(group, prepend=-1)))
    hit = np.zeros(len(text), bool)
    hit[order] = first[group - group[0]] < own
    at = np.flatnonzero(hit & whole)
    ranges: list[list[tuple[int, int]]] = [[] for _ in parts]
    for run in np.split(at, np.flatnonzero(np.diff(at) > 1) + 1):
        if len(run):  # windows of different segments never touch
            part = owner[run[0]]
            ranges[part].append((int(run[0] - starts[part]), int(run[-1] - starts[part]) + LENGTH))
    return ranges


def _cover(batches):
    """Ranges to remove, from rows sorted by anchor, segment and document."""
    parts: list[bytes] = []
    firsts: list[int] = []
    places: list[list[tuple[int, int]]] = []  # where the first document has each segment
    size, last = 0, None

    def result(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 4)],
                                          names=["doc", "text_hash", "start", "end"])

    def solved():
        return [(doc, text_hash, start + a, start + b)
                for doc, at, found in zip(firsts, places, repeated_windows(parts, np.array(firsts)))
                for text_hash, start in at for a, b in found] if len(parts) > 1 else []

    def closed():
        """Forgets the segment of an anchor that has no other: nothing else can share windows with it."""
        nonlocal size
        if alone:
            size -= len(parts.pop())
            firsts.pop()
            places.pop()

    alone = False
    for batch in batches:
        rows = []
        for anchor, doc, text_hash, start, segment in zip(*(c.to_pylist() for c in batch.columns)):
            if new := anchor != last:
                closed()
                if size > SHARD_BYTES:
                    rows += solved()
                    parts, firsts, places, size = [], [], [], 0
            if new or segment != parts[-1]:
                parts.append(segment)
                firsts.append(doc)
                places.append([])
                size += len(segment)
                alone = new
            last = anchor
            if doc == firsts[-1]:
                places[-1].append((text_hash, start))
            else:
                rows.append((doc, text_hash, start, start + len(segment)))
        yield result(rows)
    closed()
    yield result(solved())


def _removed(batches):
    for batch in batches:
        rows = []
        for text, ranges in zip(batch.column(1).cast(pa.large_binary()), batch.column(2).to_pylist()):
            data = text.as_py()
            kept, at, spans, removed = hashlib.sha256(), 0, 0, 0
            end = -1
            for span in sorted((r["start"], r["end"]) for r in ranges or ()):
                if span[0] > end:
                    spans += 1
                    kept.update(data[at:span[0]])
                    removed -= span[0]
                    removed += end if end >= 0 else 0
                at = end = max(end, span[1])
            kept.update(data[at:])
            rows.append((len(data), removed + max(end, 0), spans, kept.hexdigest()))
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, types))],
                                         names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """Byte ranges (doc, text_hash, start, end) of ``texts`` (doc, text_hash, text) that an earlier document has."""
    same = Window.partitionBy("anchor")
    wanted = (texts.mapInArrow(_anchors, "anchor long, doc long, text_hash long")
              .withColumns({"low": F.min("doc").over(same), "high": F.max("doc").over(same)}).where("low < high")
              .groupBy("doc", "text_hash").agg(F.collect_list("anchor").alias("anchors")))
    return (texts.join(wanted, ["doc", "text_hash"]).select("doc", "text_hash", "text", "anchors")
            .mapInArrow(_cut_segments, "anchor long, doc long, text_hash long, start long, segment binary")
            .repartition("anchor").sortWithinPartitions("anchor", "segment", "doc")
            .mapInArrow(_cover, "doc long, text_hash long, start long, end long"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What stays of every document: (doc_id, n_bytes, n_removed, n_spans, kept_sha256).

    Each byte goes that lies in a 50-byte string which also starts in a
    document with a smaller doc_id. Null texts are empty. Rows without id come
    after all others; rows that share an id do not remove from each other.
    """
    last = 2**63 - 1
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(last)).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select("doc", F.xxhash64("text").alias("text_hash"), "text")
    ranges = repeated_ranges(texts).groupBy("doc", "text_hash").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    return (texts.join(ranges, ["doc", "text_hash"], "left")
            .select(F.nullif("doc", F.lit(last)).alias("doc_id"), "text", "ranges")
            .mapInArrow(_removed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"))
