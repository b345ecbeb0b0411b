"""Components of similar sets, found by MinHash bands and confirmed on the full sets."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyrocast.operators.components import connected_components
from pyrocast.llm.minhash import band_keys, signature
from pyrocast.sources.stored import stored

SIGNED = "size long, key binary, bands array<long>, sketch array<long>, parity array<long>"
MEMBERS = "key binary, members array<long>"


def list_array(parts: list[np.ndarray]) -> pa.Array:
    """Arrays of 64-bit numbers as one Arrow column of lists."""
    offsets = np.concatenate(([0], np.cumsum([len(part) for part in parts]))).astype(np.int32)
    flat = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))


def set_key(members: np.ndarray) -> bytes | None:
    """A 128-bit digest that stands for a set of sorted numbers; none for an empty set."""
    return hashlib.blake2b(members.tobytes(), digest_size=16).digest() if len(members) else None


def parity(members: np.ndarray, bits: int) -> np.ndarray:
    """One bit for each of ``bits`` parts of the hash range: whether the set has an odd number of members there."""
    odd = np.bincount((members % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def signed(sets: list[np.ndarray], bands: int, rows: int, bits: int) -> list[pa.Array]:
    """The columns of ``SIGNED``. The sketch holds the lowest bit of every coordinate; ``bits`` is a multiple of 64."""
    keys, sketches = [], []
    for members in sets:
        lowest = signature(members, bands * rows) if len(members) else np.zeros(0, np.uint32)
        keys.append(band_keys(lowest, rows) if len(members) else lowest.astype(np.uint64))
        low = np.packbits((lowest & 1).astype(np.uint8))
        sketches.append(np.concatenate((low, np.zeros(-len(low) % 8, np.uint8))).view(np.uint64))
    return [pa.array([len(s) for s in sets], pa.int64()), pa.array([set_key(s) for s in sets], pa.binary()),
            list_array(keys), list_array(sketches), list_array([parity(s, bits) for s in sets])]


def _differing(a: str, b: str, column: str, bits: int) -> Column:
    """How many of the bits in two arrays of numbers differ."""
    pairs = ((F.get(f"{side}.{column}", F.lit(i)) for side in (a, b)) for i in range(-(-bits // 64)))
    return sum((F.bit_count(x.bitwiseXOR(y)) for x, y in pairs), F.lit(0))


def _plausible(a: str, b: str, threshold: int, coordinates: int, bits: int) -> Column:
    """Whether sizes, parities and sketches allow the similarity.

    Every differing parity bit needs a member that only one of the sets has, so
    parities never exclude a similar pair; they decide for all but long texts.
    Unequal coordinates differ in their lowest bit half of the time. Pairs at
    the threshold stay within eight standard deviations of what that predicts."""
    sizes = F.least(f"{a}.size", f"{b}.size") * 100 >= F.greatest(f"{a}.size", f"{b}.size") * threshold
    unshared = (F.col(f"{a}.size") + F.col(f"{b}.size")) * (100 - threshold)  # at most, times 100 + threshold
    p = (1 - threshold / 100) / 2
    most = coordinates * p + 8 * (coordinates * p * (1 - p)) ** 0.5
    return (sizes & (_differing(a, b, "parity", bits) * (100 + threshold) <= unshared)
            & (_differing(a, b, "sketch", coordinates) <= most))


def confirm(pairs: DataFrame, members_of: Callable[[DataFrame], DataFrame], threshold: int) -> DataFrame:
    """The pairs (a, b) of keys whose full sets overlap by ``threshold`` percent of their union."""
    pairs = stored(pairs, "candidate-pairs")
    wanted = stored(pairs.select(F.col("a").alias("key")).unionByName(pairs.select(F.col("b").alias("key"))).distinct(), "keys")
    sets = stored(members_of(wanted).join(wanted, "key", "left_semi").dropDuplicates(["key"]), "sets")
    left, right = (sets.select(F.col("key").alias(k), F.col("members").alias(f"in_{k}")) for k in "ab")
    common = F.size(F.array_intersect("in_a", "in_b"))
    union = F.size("in_a") + F.size("in_b") - common
    return pairs.join(left, "a").join(right, "b").where(common * 100 >= union * threshold).select("a", "b")


def similar_components(classes: DataFrame, members_of: Callable[[DataFrame], DataFrame], threshold: int,
                       coordinates: int, bits: int) -> DataFrame:
    """(key, root) for every class that is linked with another.

    ``classes`` has one row per distinct set: key and the other
    columns of ``SIGNED``.
    ``members_of`` gives the full sets for a table of keys. Classes of a band
    are first compared with its smallest key. When components are known, only
    pairs that could still join two of them are compared, so a large group is
    never compared member by member, and no link between components is lost.
    """
    buckets = classes.select("key", F.explode("bands").alias("band"))
    first = buckets.groupBy("band").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first <> last")
    facts = classes.select("key", "size", "sketch", "parity")
    shared = stored(buckets.join(first.drop("last"), "band").join(facts, "key"), "shared-bands")
    s, f = shared.alias("s"), facts.alias("f")
    stars = stored(s.join(f, (F.col("s.first") == F.col("f.key")) & (F.col("s.key") != F.col("f.key"))
                          & _plausible("s", "f", threshold, coordinates, bits))
                   .select(F.col("f.key").alias("a"), F.col("s.key").alias("b")).distinct(), "stars")
    links = stored(confirm(stars, members_of, threshold), "links")

    placed = (shared.drop("first").join(connected_components(links).withColumnRenamed("node", "key"), "key", "left")
              .withColumn("root", F.coalesce("root", "key")))
    mixed = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("band")
    placed = stored(placed.join(mixed, "band"), "unjoined-bands")
    apart = F.expr("l.band = r.band and l.key < r.key and l.root <> r.root")
    open_pairs = (placed.alias("l").join(placed.alias("r"), apart & _plausible("l", "r", threshold, coordinates, bits))
                  .select(F.col("l.key").alias("a"), F.col("r.key").alias("b")).distinct().join(stars, ["a", "b"], "left_anti"))
    more = confirm(open_pairs, members_of, threshold)
    return connected_components(links.unionByName(more)).withColumnRenamed("node", "key")
