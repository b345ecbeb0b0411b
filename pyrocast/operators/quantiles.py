"""Exact and approximate quantiles that scale past one task's memory.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group
in one buffer, which a very large column does not fit. ``exact_quantiles``
reads the values twice instead:

1. a sketch gives, for every quantile, two values that enclose it closely;
2. values below the lower one are only counted, those between the two are
   ranked, and those above are left out.

Only the narrow range between the two values is ever sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pyrocast.functions.measures import is_present
from pyrocast.operators.broadcast import bounded_broadcast
from pyrocast.session import ensure_checkpoint_dir

DEFAULT_BUCKETS = 256
# Ranks in the sketch are off by at most one part in so many.
SKETCH_ACCURACY = 10_000


def exact_quantiles(df: DataFrame, value_col: str, probs: Sequence[float],
                    group_cols: Sequence[str] = (), accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Exact, linearly interpolated quantiles of ``value_col`` per group.

    NULL and NaN values are ignored; a NULL group is a group. Returns one row
    per (group, p) for groups with at least one value:
    ``(*group_cols, p, quantile)``. The quantile for p is the value at
    position p*(n-1) of the sorted values, interpolated between its two
    neighbours. A finer ``accuracy`` makes the sketch larger and the range
    that is ranked narrower; the result is the same.
    """
    ensure_checkpoint_dir(df.sparkSession)
    probs = sorted({float(p) for p in probs})
    names = [f"_group{i}" for i in range(len(group_cols))] or ["_group0"]
    groups = [F.col(c) for c in group_cols] or [F.lit(0)]
    values = (df.select(*[g.alias(name) for g, name in zip(groups, names)], F.col(value_col).cast("double").alias("v"))
              .where(is_present("v")))

    # Twice the sketch's error and the neighbouring rank lie within this share of the rows of a large
    # group; of a small one, all values are ranked.
    margin = 4 / accuracy
    around = [min(max(p + side, 0.0), 1.0) for p in probs for side in (-margin, margin)]
    sketch = values.groupBy(*names).agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("v", around, accuracy).alias("around"))
    large = F.col("n") * margin >= 2
    ranges = sketch.select(*[F.col(name).alias(f"of{name}") for name in names], F.array(*[
        F.struct(F.lit(p).alias("p"), (F.col("n") - 1).alias("last"),
                 F.when(large, F.get("around", F.lit(2 * i))).alias("low"),
                 F.when(large, F.get("around", F.lit(2 * i + 1))).alias("high"))
        for i, p in enumerate(probs)]).alias("ranges")).checkpoint()

    same_group = [F.col(name).eqNullSafe(F.col(f"of{name}")) for name in names]
    placed = (values.join(bounded_broadcast(ranges), same_group)
              .select(*names, "v", F.explode("ranges").alias("r"))
              .where(F.col("r.high").isNull() | (F.col("v") <= F.col("r.high")))
              .groupBy(*names, "r.p", "r.last", F.when(F.col("r.low").isNull() | (F.col("v") >= F.col("r.low")), F.col("v")).alias("v"))
              .agg(F.count(F.lit(1)).alias("copies")))
    in_order = Window.partitionBy(*names, "p", "last").orderBy(F.col("v").asc_nulls_first())
    ranked = placed.withColumn("through", F.sum("copies").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    position = F.col("p") * F.col("last")

    def value_at(rank: Column) -> Column:
        here = (F.col("through") > rank) & (F.col("through") - F.col("copies") <= rank)
        return F.coalesce(F.max(F.when(here, F.col("v"))), F.raise_error(F.lit("A quantile lies outside its sketched range")).cast("double"))

    found = ranked.groupBy(*names, "p", "last").agg(value_at(F.floor(position)).alias("low"), value_at(F.ceil(position)).alias("high"))
    quantile = F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(
        F.col("low") + (position - F.floor(position)) * (F.col("high") - F.col("low")))
    return found.select(*[F.col(name).alias(c) for name, c in zip(names, group_cols)], "p", quantile.alias("quantile"))


def approx_quantiles(df: DataFrame, value_col: str, probs: Sequence[float],
                     group_cols: Sequence[str] = (), relative_error: float = 0.001) -> DataFrame:
    """Approximate quantiles: each is a value of the column whose rank lies
    within ``relative_error * n`` of the exact rank. One pass, bounded memory.

    Returns ``(*group_cols, p, quantile)`` like :func:`exact_quantiles`.
    """
    accuracy = max(1, int(round(1.0 / relative_error)))
    groups = list(group_cols)
    values = (df.select(*groups, F.col(value_col).cast("double").alias("v"))
              .where(is_present("v")))
    agg = values.groupBy(*groups).agg(
        F.percentile_approx("v", [float(p) for p in probs], accuracy).alias("qs"))
    return (agg.select(*groups, F.posexplode("qs").alias("i", "quantile"))
            .withColumn("p", F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1))
            .select(*groups, "p", "quantile"))


def running_sum_below(df: DataFrame, order_col: str, value_col: str, out: str,
                      buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``out``: the sum of ``value_col`` over rows whose ``order_col`` is
    strictly smaller, without ordering the whole table in one task.

    ``order_col`` should be distinct per row (e.g. after a group-by on it).
    Rows are bucketed at approximate quantiles of ``order_col``; bucket totals
    become running offsets (a table of ``buckets`` rows), and only rows of
    one bucket are ordered together.
    """
    cut_points = [i / buckets for i in range(1, buckets)]
    bounds = df.agg(F.percentile_approx(order_col, cut_points, 10 * buckets).alias("_bounds"))
    bounds = bounds.withColumn("_one", F.lit(1))
    # One row of bucket bounds, and at most ``buckets`` offset rows: bounded
    # by construction, so broadcast without a count.
    bucketed = (df.withColumn("_one", F.lit(1)).join(F.broadcast(bounds), "_one")
                .withColumn("_bucket", F.size(F.filter("_bounds", lambda b: b < F.col(order_col))))
                .drop("_bounds", "_one"))
    totals = bucketed.groupBy("_bucket").agg(F.sum(value_col).alias("_bucket_sum"))
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_bucket_sum").over(
        Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_bucket_sum")
    within = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (bucketed.join(F.broadcast(offsets), "_bucket")
            .withColumn(out, F.col("_offset") + F.coalesce(F.sum(value_col).over(within), F.lit(0)))
            .drop("_bucket", "_offset"))
