"""Statistics over fact tables: quantiles, thresholds, target summary, correlations."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyrocast.functions.measures import is_present
from pyrocast.operators.quantiles import approx_quantiles, exact_quantiles

# Percentiles of the training target that split intensity into three tiers.
TIER_PERCENTILES = (0.33, 0.66)

TRAIN_YEARS = (2023, 2024)
TEST_YEARS = (2025,)

# The four daily measures whose pairwise correlations the exploration report shows.
DAILY_MEASURES = ("detections", "fire_risk_mean", "precipitation_total", "dry_days_max")


def _pick(p: float):
    return F.max(F.when(F.abs(F.col("p") - p) < 1e-12, F.col("quantile")))


def column_quantile(df: DataFrame, col: str, p: float) -> DataFrame:
    """One row ``(p, quantile)``: the exact interpolated p-quantile, NULL when empty."""
    q = exact_quantiles(df, col, [p])
    one = df.sparkSession.range(1).select(F.lit(float(p)).alias("p"))
    return one.join(q, "p", "left").select("p", "quantile")


def train_rows(weekly: DataFrame, years: Sequence[int] = TRAIN_YEARS) -> DataFrame:
    """Weekly facts of the training years."""
    return weekly.where(F.col("year").isin(list(years)))


def risk_thresholds(weekly: DataFrame, years: Sequence[int] = TRAIN_YEARS,
                    percentiles: Sequence[float] = TIER_PERCENTILES) -> DataFrame:
    """One row (low, high): exact 33rd and 66th percentiles of the observed
    weekly mean FRP over the training years."""
    q = exact_quantiles(train_rows(weekly, years).select("frp_mean"), "frp_mean", percentiles)
    return q.agg(_pick(percentiles[0]).alias("low"), _pick(percentiles[1]).alias("high"))


def approx_risk_thresholds(weekly: DataFrame, years: Sequence[int] = TRAIN_YEARS,
                           percentiles: Sequence[float] = TIER_PERCENTILES,
                           relative_error: float = 0.001) -> DataFrame:
    """As :func:`risk_thresholds` with ``percentile_approx``: one bounded pass."""
    q = approx_quantiles(train_rows(weekly, years).select("frp_mean"), "frp_mean",
                         percentiles, (), relative_error)
    return q.agg(_pick(percentiles[0]).alias("low"), _pick(percentiles[1]).alias("high"))


def threshold_values(thresholds: DataFrame) -> tuple[float, float]:
    """The (low, high) pair as Python floats: one row reaches the Spark driver."""
    row = thresholds.first()
    return float(row["low"]), float(row["high"])


def target_distribution(train: DataFrame, col: str = "label") -> DataFrame:
    """One row: rows, mean, median, p25, p75, min and max of the target."""
    moments = train.agg(F.count(F.lit(1)).alias("rows"), F.avg(col).alias("mean"),
                        F.min(col).alias("min"), F.max(col).alias("max"))
    q = exact_quantiles(train.select(col), col, (0.5, 0.25, 0.75)).agg(
        _pick(0.5).alias("median"), _pick(0.25).alias("p25"), _pick(0.75).alias("p75"))
    return _one_row_join(moments, q).select("rows", "mean", "median", "p25", "p75", "min", "max")


def _one_row_join(a: DataFrame, b: DataFrame) -> DataFrame:
    """Join two one-row frames side by side on a shared constant key."""
    return a.withColumn("_one", F.lit(1)).join(b.withColumn("_one", F.lit(1)), "_one", "left").drop("_one")


def correlation_matrix(df: DataFrame, cols: Sequence[str] = DAILY_MEASURES) -> DataFrame:
    """Pearson correlation for every ordered pair of ``cols``, diagonal included.

    Each pair uses only rows where both values are present. NULL when fewer
    than two rows remain or a column is constant over them. One scan computes
    every pair's sample covariance and deviations.
    """
    aggs = []
    pairs = list(combinations(range(len(cols)), 2))
    for i, c in enumerate(cols):
        aggs += [F.count_if(is_present(c)).alias(f"n{i}"), F.stddev_samp(
            F.when(is_present(c), F.col(c))).alias(f"s{i}")]
    for i, j in pairs:
        a, b = cols[i], cols[j]
        both = is_present(a) & is_present(b)
        av, bv = F.when(both, F.col(a)), F.when(both, F.col(b))
        aggs += [F.count_if(both).alias(f"n{i}_{j}"), F.covar_samp(av, bv).alias(f"c{i}_{j}"),
                 F.stddev_samp(av).alias(f"sa{i}_{j}"), F.stddev_samp(bv).alias(f"sb{i}_{j}")]
    wide = df.agg(*aggs)
    entries = []
    for i, c in enumerate(cols):
        diag = F.when((F.col(f"n{i}") >= 2) & (F.col(f"s{i}") > 0), F.lit(1.0))
        entries.append(F.struct(F.lit(c).alias("col_a"), F.lit(c).alias("col_b"), diag.alias("corr")))
    for i, j in pairs:
        ok = (F.col(f"n{i}_{j}") >= 2) & (F.col(f"sa{i}_{j}") > 0) & (F.col(f"sb{i}_{j}") > 0)
        r = F.col(f"c{i}_{j}") / (F.col(f"sa{i}_{j}") * F.col(f"sb{i}_{j}"))
        r = F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
        entries.append(F.struct(F.lit(cols[i]).alias("col_a"), F.lit(cols[j]).alias("col_b"), r.alias("corr")))
        entries.append(F.struct(F.lit(cols[j]).alias("col_a"), F.lit(cols[i]).alias("col_b"), r.alias("corr")))
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.col_a", "e.col_b", "e.corr")


def seasonal_intensity(weekly: DataFrame, years: Sequence[int] = TRAIN_YEARS, p: float = 0.9) -> DataFrame:
    """Per biome and calendar month over ``years``: weekly rows, mean weekly
    FRP and its exact interpolated ``p`` quantile, the seasonal profile the
    forecasts learn from."""
    rows = train_rows(weekly, years)
    means = rows.groupBy("biome", "month").agg(F.count(F.lit(1)).alias("weekly_rows"),
                                               F.avg("frp_mean").alias("frp_mean"))
    high = exact_quantiles(rows, "frp_mean", [p], ["biome", "month"]).select(
        "biome", "month", F.col("quantile").alias("frp_p90"))
    return means.join(high, ["biome", "month"], "left")
