"""Token ids of a corpus in binary files, with constant-time access by document.

A store is a folder:

- ``ids/*.bin``: raw little-endian ids of 16 bits, or 32 for larger
  vocabularies, one document after the other in ascending order of doc_id,
  without headers, so that a training job can map a file into memory.
- ``shards/``: a Parquet table of these files: shard, file, before (ids in all
  shards before it), n_ids, and width (bytes of an id).
- ``index/*.bin``: for one bucket of keys each, a minimal perfect hash and one
  record a key: a 32-bit fingerprint, shard, first id in the shard, length.
- ``buckets/``: a Parquet table of these files: bucket, buckets (how many there
  are), file, n_keys.
- ``keys/``: a Parquet table of all keys, (doc_id, copy).

A key is a doc_id and a copy number, since rows may share an id (or have
none): the first in file order is copy 0. Every attempt of a task writes files
of its own name and only the tables above say which count, so lost executors
and repeated tasks leave at most unused files.
"""

from __future__ import annotations

import math
import posixpath
import uuid
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrocast.llm import perfect_hash
from pyrocast.llm.byte_pairs import load_encoding
from pyrocast.llm.words import scramble

# Keys a bucket of the index holds on average.
BUCKET_KEYS = 1 << 16
RECORD = np.dtype([("fingerprint", "<u4"), ("shard", "<u4"), ("first", "<u8"), ("length", "<u4")])
PLACES = "doc_id long, copy long, shard int, first long, length long"
_NO_ID = np.uint64(0x6E756C6C)


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it, for a local path or an address such as s3:// or hdfs://."""
    return fs.FileSystem.from_uri(path)


def key_hashes(doc_ids: pa.Array, copies: pa.Array) -> np.ndarray:
    """64-bit hashes of keys."""
    ids = doc_ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    salt = copies.to_numpy(zero_copy_only=False).astype(np.uint64) * np.uint64(2)
    missing = doc_ids.is_null().to_numpy(zero_copy_only=False)
    return scramble(ids ^ scramble(salt + missing.astype(np.uint64) + _NO_ID))


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return (scramble(hashes ^ _NO_ID) >> np.uint64(32)).astype(np.uint32)


def _encode(tokenizer: str, end_id: int, folder: str, width: int):
    def write(batches):
        encoding = load_encoding(tokenizer)
        shard, out, at, seen, copy = TaskContext.get().partitionId(), None, 0, object(), 0
        name = f"{shard:06d}-{uuid.uuid4().hex[:12]}.bin"
        system, root = open_folder(f"{folder}/ids")
        try:
            for batch in batches:
                rows = []
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    out = out or system.open_output_stream(posixpath.join(root, name))
                    ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), end_id)
                    out.write(ids.astype(f"<u{width}").tobytes())
                    seen, copy = doc_id, copy + 1 if doc_id == seen else 0
                    rows.append((doc_id, copy, shard, at, len(ids)))
                    at += len(ids)
                if rows:
                    types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
                    columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array([name] * len(rows))],
                                                     names=["doc_id", "copy", "shard", "first", "length", "file"])
        finally:
            if out:
                out.close()

    return write


def _shard_table(places: DataFrame, width: int) -> list[tuple]:
    """Per shard: its number, file, ids before it, ids, width, first id, and that id's rows in earlier shards.

    One row a file, however many documents there are."""
    key = F.struct(F.col("doc_id").isNotNull(), "doc_id")
    shards = places.groupBy("shard").agg(
        F.any_value("file").alias("file"), F.sum("length").alias("n_ids"), F.min(key)["doc_id"].alias("low"),
        F.max(F.struct(key, "copy")).alias("last")).orderBy("shard").collect()
    rows, before, seen, copies = [], 0, object(), 0
    for s in shards:
        carried = copies if s.low == seen else 0
        rows.append((s.shard, s.file, before, s.n_ids, width, s.low, carried))
        last = s.last[0]["doc_id"]
        copies = s.last["copy"] + 1 + (carried if last == s.low else 0)
        before, seen = before + s.n_ids, last
    return rows


def _with_buckets(keys: DataFrame, buckets: int) -> DataFrame:
    """Adds each key's hash and bucket."""
    at = [keys.columns.index(name) for name in ("doc_id", "copy")]

    def add(batches):
        for batch in batches:
            hashes = key_hashes(*(batch.column(i) for i in at))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(hashes.view(np.int64)), pa.array((hashes % np.uint64(buckets)).astype(np.int32))],
                names=[*batch.schema.names, "hash", "bucket"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in keys.schema)
    return keys.mapInArrow(add, f"{fields}, hash long, bucket int")


def _index(folder: str, buckets: int):
    def write(table: pa.Table) -> pa.Table:
        hashes = table["hash"].to_numpy().view(np.uint64)
        hashing = perfect_hash.build(hashes)
        records = np.zeros(len(hashes), RECORD)
        at = perfect_hash.find(hashing, hashes)
        records["fingerprint"][at] = _fingerprints(hashes)
        for name in ("shard", "first", "length"):
            records[name][at] = table[name].to_numpy()
        bucket = table["bucket"][0].as_py()
        name = f"{bucket:06d}-{uuid.uuid4().hex[:12]}.bin"
        system, root = open_folder(f"{folder}/index")
        with system.open_output_stream(posixpath.join(root, name)) as out:
            out.write(np.array([len(hashing.levels), len(hashing.words), len(records)], "<u8").tobytes())
            for part in (*hashing, records):
                out.write(part.tobytes())
        return pa.table({"bucket": pa.array([bucket], pa.int32()), "buckets": pa.array([buckets], pa.int32()), "file": [name],
                         "n_keys": pa.array([len(records)], pa.int64())})

    return write


def read_bucket(path: str) -> tuple[perfect_hash.PerfectHash, np.ndarray]:
    """The hash and the records of one index file."""
    system, name = open_folder(path)
    with system.open_input_file(name) as file:
        data = file.read()
    n_levels, n_words, n_keys = (int(n) for n in np.frombuffer(data, "<u8", 3))
    at, parts = 24, []
    for dtype, count in (("<u8", n_words), ("<u4", n_words), ("<u8", n_levels), (RECORD, n_keys)):
        parts.append(np.frombuffer(data, dtype, count, at))
        at += parts[-1].nbytes
    return perfect_hash.PerfectHash(*parts[:3]), parts[3]


def bucket_count(files: dict[int, dict]) -> int:
    """Number of buckets that keys are dealt to, empty ones included."""
    return next((file["buckets"] for file in files.values()), 1)


def find_records(bucket: tuple[perfect_hash.PerfectHash, np.ndarray], hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys the bucket holds, by their fingerprints, and the records of those."""
    hashing, records = bucket
    at = perfect_hash.find(hashing, hashes)
    known = at >= 0
    known[known] = records["fingerprint"][at[known]] == _fingerprints(hashes[known])
    return known, records[at[known]]


def write_store(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 2) -> None:
    """Encodes all texts with a byte-level tokenizer file and writes a store into ``folder``.

    Each document's ids end with ``end_id``; a null text is empty and has that
    id alone. Rows without an id come first; rows of one id are ordered by a
    hash of their text. Other columns are ignored. Documents are dealt by
    ranges of their ids, so many rows of one id spread over several shards.
    """
    spark = docs.sparkSession
    width = 2 if max(load_encoding(tokenizer).max_token_value, end_id) < 1 << 16 else 4
    order = [F.col("doc_id").asc_nulls_first(), "tie"]
    for part in ("ids", "index"):
        system, path = open_folder(f"{folder}/{part}")
        system.create_dir(path)
    dealt = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("tie", F.xxhash64("text"))
             .repartitionByRange(*order).sortWithinPartitions(*order))
    encoded = dealt.select("doc_id", "text").mapInArrow(_encode(tokenizer, end_id, folder, width), f"{PLACES}, file string")
    encoded.write.parquet(f"{folder}/encoded")
    places = spark.read.parquet(f"{folder}/encoded")

    shards = spark.createDataFrame(_shard_table(places, width),
                                   "shard int, file string, before long, n_ids long, width int, low long, carried long")
    shards.coalesce(1).write.parquet(f"{folder}/shards")
    carried = F.when(F.col("doc_id").eqNullSafe(F.col("low")), F.col("carried")).otherwise(0)
    keyed = (places.drop("file").join(F.broadcast(shards.select("shard", "low", "carried")), "shard")  # a row a file
             .withColumn("copy", F.col("copy") + carried).drop("low", "carried"))
    keyed.select("doc_id", "copy").write.parquet(f"{folder}/keys")
    buckets = max(1, math.ceil(places.count() / BUCKET_KEYS))
    (_with_buckets(keyed, buckets).groupBy("bucket").applyInArrow(_index(folder, buckets), "bucket int, buckets int, file string, n_keys long")
     .write.parquet(f"{folder}/buckets"))


def find_documents(keys: DataFrame, folder: str) -> DataFrame:
    """Where the documents of ``keys`` (doc_id, copy) lie: their shard, first id there and length.

    Keys that the store doesn't have are left out. Each key is sent to its
    bucket of the index, which is read once; give every key once."""
    files = _table(folder, "buckets", "bucket")

    def find(table: pa.Table) -> pa.Table:
        file = files.get(table["bucket"][0].as_py())
        known, records = find_records(read_bucket(f"{folder}/index/{file['file']}"), table["hash"].to_numpy().view(np.uint64)) if file else (
            np.zeros(len(table), bool), np.zeros(0, RECORD))
        kept = table.select(["doc_id", "copy"]).filter(pa.array(known))
        for name, kind in (("shard", np.int32), ("first", np.int64), ("length", np.int64)):
            kept = kept.append_column(name, pa.array(records[name].astype(kind)))
        return kept

    return _with_buckets(keys.select("doc_id", "copy"), bucket_count(files)).groupBy("bucket").applyInArrow(find, PLACES)


def read_documents(places: DataFrame, folder: str) -> DataFrame:
    """Reads the ids of ``places`` back: (doc_id, copy, start, n_tokens, ids_crc32).

    ``start`` counts the ids of all documents before; the checksum is that of
    the ids as little-endian 32-bit numbers. Each task reads neighbouring
    documents in file order."""
    shards = _table(folder, "shards", "shard")

    def read(batches):
        file, shard = None, None
        system, root = open_folder(f"{folder}/ids")
        for batch in batches:
            rows = []
            for doc_id, copy, at, first, length in zip(*(c.to_pylist() for c in batch.columns)):
                if at != shard:
                    shard, width = at, shards[at]["width"]
                    file = system.open_input_stream(posixpath.join(root, shards[at]["file"]), buffer_size=1 << 20)
                    position = 0
                if first * width > position:
                    file.read(first * width - position)
                ids = np.frombuffer(file.read(length * width), f"<u{width}")
                position = (first + length) * width
                rows.append((doc_id, copy, shards[at]["before"] + first, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 names=["doc_id", "copy", "start", "n_tokens", "ids_crc32"])

    dealt = places.repartitionByRange("shard", "first").sortWithinPartitions("shard", "first")
    return dealt.mapInArrow(read, "doc_id long, copy long, start long, n_tokens long, ids_crc32 long")


def stored_keys(spark: SparkSession, folder: str) -> DataFrame:
    """All keys of a store."""
    return spark.read.parquet(f"{folder}/keys")


@lru_cache(maxsize=8)
def _table(folder: str, name: str, key: str) -> dict[int, dict]:
    """One of a store's small tables by its key; it has one row a file."""
    system, path = open_folder(f"{folder}/{name}")
    return {row[key]: row for row in ds.dataset(path, filesystem=system, format="parquet").to_table().to_pylist()}


class TokenStore:
    """Reads single documents of a store in constant time, without Spark: ``TokenStore(folder)[42]``."""

    def __init__(self, folder: str):
        self.folder, self.shards, self.buckets = folder, _table(folder, "shards", "shard"), _table(folder, "buckets", "bucket")
        self.bucket = lru_cache(maxsize=64)(lambda file: read_bucket(f"{folder}/index/{file}"))

    def read(self, doc_id: int | None, copy: int = 0) -> np.ndarray:
        """A document's ids; a KeyError if the store doesn't have it."""
        hashes = key_hashes(pa.array([doc_id], pa.int64()), pa.array([copy]))
        file = self.buckets.get(int(hashes[0] % np.uint64(bucket_count(self.buckets))))
        known, records = find_records(self.bucket(file["file"]), hashes) if file else ([False], None)
        if not known[0]:
            raise KeyError((doc_id, copy))
        shard, first, length = (int(records[name][0]) for name in ("shard", "first", "length"))
        width = self.shards[shard]["width"]
        system, path = open_folder(f"{self.folder}/ids/{self.shards[shard]['file']}")
        with system.open_input_file(path) as data:
            return np.frombuffer(data.read_at(length * width, first * width), f"<u{width}")

    def __getitem__(self, doc_id: int | None) -> np.ndarray:
        return self.read(doc_id)
