"""Seeded sampling, stratified splitting and synthetic negatives.

Every draw is a keyed hash (``keyed_draw``), so results depend only on the
seed and the rows, never on partitioning or input order. Exact sizes come
from :func:`flag_smallest`, which selects the k smallest draws per group
without a window over a whole group:

1. the top bits of a draw name its bucket (draws are uniform, so buckets
   are balanced whatever the data);
2. rows are counted per (group, bucket), a table of at most
   groups x 2^20 rows, and turned into running offsets;
3. buckets below the one that holds the k-th draw are taken whole, buckets
   above are skipped, and only that bucket's rows are ranked.
"""

from __future__ import annotations

import decimal
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyrocast.functions.calendar import cyclic
from pyrocast.functions.keyed_random import DRAW_BITS, keyed_draw, keyed_uniform
from pyrocast.operators.broadcast import bounded_broadcast
from pyrocast.operators.features import MISSING_LABEL, apply_encoder, fit_label_encoder
from pyrocast.operators.stats import column_quantile
from pyrocast.schema import EXAMPLE_KEYS
from pyrocast.session import ensure_checkpoint_dir

BUCKET_BITS = 20

# Rows of one group of identical rows expanded by one task; larger groups
# are split into chunks spread over tasks first.
COPY_CHUNK = 65_536


def round_half_even(x: decimal.Decimal) -> int:
    return int(x.quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_EVEN))


def flag_smallest(df: DataFrame, draw: str, tiebreak: Sequence[str], k: DataFrame | int,
                  group_cols: Sequence[str] = (), out: str = "selected") -> DataFrame:
    """Add boolean ``out``: whether a row is among the ``k`` smallest by
    (draw, *tiebreak) within its group.

    ``k`` is an int for every group, or a DataFrame ``(*group_cols, k)``.
    """
    ensure_checkpoint_dir(df.sparkSession)
    groups = list(group_cols)
    rows = df.withColumn("_bucket", F.shiftright(F.col(draw), DRAW_BITS - BUCKET_BITS))
    per_bucket = rows.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_in_bucket"))
    order = (Window.partitionBy(*groups) if groups else Window).orderBy("_bucket")
    per_bucket = per_bucket.withColumn("_before", F.coalesce(F.sum("_in_bucket").over(
        order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    if isinstance(k, int):
        per_bucket = per_bucket.withColumn("_k", F.lit(k).cast("long"))
    else:
        per_bucket = per_bucket.join(bounded_broadcast(k.withColumnRenamed("k", "_k")), groups)
    edges = (per_bucket.where("_before < _k").groupBy(*[F.col(g).alias(f"_of_{g}") for g in groups])
             .agg(F.max("_bucket").alias("_edge"), F.max_by(F.col("_k") - F.col("_before"), "_bucket").alias("_need")).checkpoint())
    same_group = [F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in groups] or F.lit(True)
    # One row per group; a group of which nothing is taken has none.
    tagged = rows.join(bounded_broadcast(edges), same_group, "left")
    at_edge = F.coalesce(F.col("_bucket") == F.col("_edge"), F.lit(False))
    within = Window.partitionBy(*groups, "_bucket").orderBy(draw, *tiebreak)
    whole = tagged.where(~at_edge).withColumn(out, F.coalesce(F.col("_bucket") < F.col("_edge"), F.lit(False)))
    ranked = tagged.where(at_edge).withColumn(out, F.row_number().over(within) <= F.col("_need"))
    return whole.unionByName(ranked).drop("_bucket", "_edge", "_need", *[f"_of_{g}" for g in groups])


def expand_copies(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Give every row an identity: (row content, copy number).

    Identical rows are counted once (a partial aggregate), then re-expanded
    with copy numbers 0..m-1. A group of m identical rows is first split into
    chunks of ``COPY_CHUNK`` that are spread across tasks, so even a group
    holding a third of the table expands in parallel.
    """
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    chunks = counted.withColumn("_chunk", F.explode(F.sequence(
        F.lit(0).cast("long"), (F.ceil(F.col("_m") / COPY_CHUNK) - 1).cast("long"))))
    spread = chunks.repartition(*[F.col(c) for c in cols], F.col("_chunk"))
    return spread.withColumn("_copy", F.explode(F.sequence(
        F.col("_chunk") * COPY_CHUNK,
        F.least(F.col("_m"), (F.col("_chunk") + 1) * COPY_CHUNK) - 1))).drop("_m", "_chunk")


def exact_sample(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Exactly round(fraction * n) rows without replacement, halves to even.

    Every row, repeats included, is equally likely; the same seed gives the
    same rows whatever the partitioning or input order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cols = [F.col(f"`{c}`") for c in df.columns]
    # Hashes skip nulls, so where they are is hashed too.
    content = [F.xxhash64(F.lit(part), F.array(*[c.isNull() for c in cols]), *cols).alias(f"_content{part}") for part in (0, 1)]
    names = ["_content0", "_content1"]
    # Only hashes are counted, drawn and ranked; whole rows are read again for those that were chosen.
    drawn = (expand_copies(df.select(*content), names)
             .withColumn("_draw", keyed_draw(seed, "sample", *names, "_copy")).checkpoint())
    k = round_half_even(decimal.Decimal(repr(fraction)) * drawn.count())
    chosen = (flag_smallest(drawn, "_draw", [*names, "_copy"], k).where("selected")
              .groupBy(*names).agg(F.count(F.lit(1)).alias("_taken")).checkpoint())
    rows = df.select(F.struct(*cols).alias("_row"), *content).join(bounded_broadcast(chosen), names)
    return (rows.groupBy(*names, "_taken").agg(F.any_value("_row").alias("_row"))
            .select("_row", F.explode(F.sequence(F.lit(1).cast("long"), "_taken"))).select("_row.*"))


def stratified_split(examples: DataFrame, label: str = "had_fire", keys: Sequence[str] = EXAMPLE_KEYS,
                     test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split``: in each class of n rows exactly ceil(test_fraction * n)
    rows, those with the smallest keyed draws, are 'test'; the rest 'train'."""
    ensure_checkpoint_dir(examples.sparkSession)
    frac = decimal.Decimal(repr(test_fraction))
    drawn = examples.withColumn("_draw", keyed_draw(seed, "split", *keys)).checkpoint(eager=True)
    sizes = drawn.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()
    k = examples.sparkSession.createDataFrame(
        [(r[label], int(math.ceil(frac * r["n"]))) for r in sizes], f"{label} int, k long")
    flagged = flag_smallest(drawn, "_draw", list(keys), k, [label], "_test")
    split = F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train"))
    return flagged.withColumn("split", split).drop("_draw", "_test")


# Ranges of the synthetic no-fire draws.
NEGATIVE_PRECIPITATION = (20.0, 100.0)
NEGATIVE_DRY_DAYS = 3
NEGATIVE_RISK_QUANTILE = 0.2

DAILY_COLUMNS = ["week", "municipality", "state", "year", "month", "day", "detections",
                 "fire_risk_mean", "precipitation_total", "dry_days_max", "biome", "had_fire"]


def synthesize_negatives(positives: DataFrame, seed: int = 42) -> DataFrame:
    """Every positive plus one no-fire twin with the same keys and biome.

    Twins have 0 detections, fire risk uniform in [0, q) where q is the
    exact 0.2-quantile of the positives' mean fire risk, precipitation
    uniform in [20, 100) and dry days one of 0, 1, 2.
    """
    q_row = column_quantile(positives, "fire_risk_mean", NEGATIVE_RISK_QUANTILE).first()
    q = float(q_row["quantile"]) if q_row and q_row["quantile"] is not None else 0.0
    keys = ["municipality", "state", "year", "month", "day"]
    lo, hi = NEGATIVE_PRECIPITATION
    twins = positives.select(
        "week", "municipality", "state", "year", "month", "day",
        F.lit(0).cast("long").alias("detections"),
        (keyed_uniform(seed, "fire_risk", *keys) * F.lit(q)).alias("fire_risk_mean"),
        (F.lit(lo) + keyed_uniform(seed, "precipitation", *keys) * F.lit(hi - lo)).alias("precipitation_total"),
        F.floor(keyed_uniform(seed, "dry_days", *keys) * NEGATIVE_DRY_DAYS).cast("double").alias("dry_days_max"),
        "biome", F.lit(0).alias("had_fire"))
    return positives.select(*DAILY_COLUMNS).unionByName(twins)


def classification_feature_table(examples: DataFrame) -> DataFrame:
    """The classifier's six features and label per example, identity kept.

    ``biome_code`` numbers the biomes of these rows from 0 in binary order,
    a missing biome encoded as its own label.
    """
    encoder = fit_label_encoder(examples, "biome", "biome_code", MISSING_LABEL)
    rows = apply_encoder(examples, encoder, "biome", "biome_code", MISSING_LABEL)
    w_sin, w_cos = cyclic("week", 52)
    return rows.select("municipality", "state", "year", "month", "day", "week",
                       F.col("precipitation_total").cast("double").alias("precipitation_total"),
                       F.col("dry_days_max").cast("double").alias("dry_days_max"),
                       "biome_code", w_sin.alias("week_sin"), w_cos.alias("week_cos"), "had_fire")
