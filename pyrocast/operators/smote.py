"""SMOTE oversampling with exact nearest neighbours.

The minority class grows to the majority's size with points
x + u * (y - x), where x is a minority row, y one of its k nearest other
minority rows (Euclidean over the features) and u in [0, 1) one draw shared
by all features.

Neighbours are exact and found without comparing all pairs, among distinct
minority feature vectors with copy counts, so that identical rows cost one
point (see ``pyrocast.operators.neighbours``).

Bases are assigned deterministically: with deficit d over m minority rows,
every row bases floor(d / m) new points and the d mod m rows with the
smallest keyed draws base one more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyrocast.functions.keyed_random import keyed_draw, keyed_uniform
from pyrocast.operators.neighbours import nearest_vectors
from pyrocast.operators.sampling import flag_smallest
from pyrocast.schema import CLASSIFICATION_FEATURES
from pyrocast.session import ensure_checkpoint_dir


def smote(train: DataFrame, label: str = "had_fire", features: Sequence[str] = CLASSIFICATION_FEATURES,
          k: int = 5, seed: int = 42, id_cols: Sequence[str] | None = None) -> DataFrame:
    """Oversample the minority class of ``train`` to the majority's size.

    Returns the features as doubles, ``label`` and ``synthetic``: every input
    row (false) plus the synthetic minority rows (true); none when balanced.

    Neighbour search runs over distinct feature vectors with copy counts, so
    many identical rows cost one point: a row's nearest other rows are first
    its own copies (distance 0), then the copies of the nearest other vectors.
    """
    ensure_checkpoint_dir(train.sparkSession)
    feats = list(features)
    ids = list(id_cols) if id_cols else feats + [label]
    rows = train.select(*[F.col(f).cast("double").alias(f) for f in feats], F.col(label).cast("int").alias(label),
                        F.sha2(F.to_json(F.struct(*[F.col(c) for c in ids])), 256).alias("_id"))
    originals = rows.select(*feats, label, F.lit(False).alias("synthetic"))
    counts = {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2 or len(set(counts.values())) == 1:
        return originals
    minority = min(counts, key=lambda c: (counts[c], c))
    m = counts[minority]
    deficit = max(counts.values()) - m
    if m < 2:
        return originals
    k_eff = min(k, m - 1)
    base_each, extra = divmod(deficit, m)
    pool = rows.where(F.col(label) == minority).withColumn(
        "_vid", F.sha2(F.to_json(F.struct(*[F.col(f) for f in feats])), 256))
    vectors = pool.groupBy("_vid", *feats).agg(F.count(F.lit(1)).alias("_m")).checkpoint(eager=True)
    pool = pool.withColumn("_draw", keyed_draw(seed, "smote-base", "_id"))
    pool = flag_smallest(pool, "_draw", ["_id"], extra, (), "_extra")
    bases = (pool.withColumn("_children", F.lit(base_each) + F.col("_extra").cast("int"))
             .where(F.col("_children") > 0).select("_id", "_vid", "_children", *feats)
             .checkpoint(eager=True))
    base_vectors = vectors.join(bases.select("_vid").distinct(), "_vid", "left_semi") \
        .withColumn("_need", F.lit(k_eff) - (F.col("_m") - 1)).where(F.col("_need") > 0)
    neighbours = nearest_vectors(vectors, base_vectors, feats)

    children = bases.withColumn("_child", F.explode(F.sequence(F.lit(0), F.col("_children") - 1)))
    children = children.join(vectors.select("_vid", F.col("_m").alias("_own")), "_vid")
    children = children.withColumn(
        "_rank", (F.floor(keyed_uniform(seed, "smote-neighbour", "_id", "_child") * k_eff) + 1).cast("long")
    ).withColumn("_gap", keyed_uniform(seed, "smote-gap", "_id", "_child")) \
        .withColumn("_other", F.col("_rank") - (F.col("_own") - 1))
    x = children.alias("x")
    link = neighbours.alias("l")
    linked = x.join(link, (F.col("x._vid") == F.col("l._vid")) & (F.col("x._other") > F.col("l._before"))
                    & (F.col("x._other") <= F.col("l._through")), "left")
    y = vectors.select(F.col("_vid").alias("_y_vid"), *[F.col(f).alias(f"_y_{f}") for f in feats])
    joined = linked.join(y, F.col("l._nbr") == F.col("_y_vid"), "left")
    # A rank within the row's own copies pairs it with an identical row.
    target = {f: F.when(F.col("x._other") <= 0, F.col(f"x.{f}")).otherwise(F.col(f"_y_{f}")) for f in feats}
    synthetic = joined.select(
        *[(F.col(f"x.{f}") + F.col("x._gap") * (target[f] - F.col(f"x.{f}"))).alias(f) for f in feats],
        F.lit(minority).alias(label), F.lit(True).alias("synthetic"))
    return originals.unionByName(synthetic)
