"""Counts, centroids and the weekly and daily fact tables.

Every rollup is one ``groupBy().agg()``: Spark computes partial aggregates
before the shuffle, so a municipality holding a third of all rows sends one
partial row per task, not its detections. Rows whose group key is NULL are
left out per operator (a row with no biome still counts for its state).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyrocast.functions.calendar import parse_pass_time
from pyrocast.functions.measures import is_present
from pyrocast.operators.cleaning import clean_detections, impute_median, with_calendar
from pyrocast.schema import DAILY_KEYS, WEEKLY_KEYS


def _not_null(*cols: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def ranked_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per non-NULL ``key``, largest first, with ``position`` from 1.

    Ties go to the smaller key in binary order. The position window runs
    over the aggregated result, one row per distinct key.
    """
    counts = (df.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias("detections")))
    order = Window.orderBy(F.col("detections").desc(), F.col(key).asc())
    return counts.withColumn("position", F.row_number().over(order))


def count_by_biome(detections: DataFrame) -> DataFrame:
    """Detections per biome, largest first: (biome, detections, position)."""
    return ranked_counts(detections, "biome")


def count_by_state(detections: DataFrame) -> DataFrame:
    """Detections per state, largest first: (state, detections, position)."""
    return ranked_counts(detections, "state")


def count_by_month(detections: DataFrame) -> DataFrame:
    """Detections per calendar month of the parsed pass time, years pooled."""
    months = with_calendar(detections.select("pass_time")).where(F.col("month").isNotNull())
    return months.groupBy("month").agg(F.count(F.lit(1)).alias("detections"))


def municipality_centroids(detections: DataFrame) -> DataFrame:
    """Mean coordinates per (municipality, state, biome), with the row count."""
    keys = ["municipality", "state", "biome"]
    return (detections.where(_not_null(*keys)).groupBy(*keys)
            .agg(F.avg("latitude").alias("latitude"),
                 F.avg("longitude").alias("longitude"),
                 F.count(F.lit(1)).alias("detections")))


def weekly_facts(clean: DataFrame) -> DataFrame:
    """Weekly rollup of cleaned detections (see :func:`weekly_rollup`)."""
    return (clean.where(_not_null(*WEEKLY_KEYS)).groupBy(*WEEKLY_KEYS)
            .agg(F.avg("frp").alias("frp_mean"),
                 F.max("frp").alias("frp_max"),
                 F.sum("precipitation").alias("precipitation_total"),
                 F.max("dry_days").alias("dry_days_max"),
                 F.avg("latitude").alias("latitude"),
                 F.avg("longitude").alias("longitude")))


def weekly_rollup(detections: DataFrame) -> DataFrame:
    """Weekly fire facts per (week, municipality, state, year, month, biome).

    Detections are cleaned first (calendar keys, clamped measures). FRP mean
    and max, summed precipitation (once per detection), maximum dry days and
    mean coordinates. These are the regressor's training rows.
    """
    return weekly_facts(clean_detections(detections))


def daily_facts(imputed: DataFrame) -> DataFrame:
    """Daily rollup of imputed detections with calendar keys (see :func:`daily_rollup`)."""
    precipitation = F.when(is_present("precipitation"), F.col("precipitation"))
    # A row per biome first, so that the modal biome is the largest of a few rows.
    per_biome = (imputed.where(_not_null(*DAILY_KEYS)).groupBy(*DAILY_KEYS, "biome")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("fire_risk").alias("risk"), F.count("fire_risk").alias("risks"),
                      F.sum(precipitation).alias("rain"), F.max("dry_days").alias("dry")))
    label = F.when(F.col("biome").isNotNull(), F.struct(-F.col("n"), "biome"))
    return (per_biome.groupBy(*DAILY_KEYS)
            .agg(F.sum("n").alias("detections"),
                 F.try_divide(F.sum("risk"), F.sum("risks")).alias("fire_risk_mean"),
                 F.coalesce(F.sum("rain"), F.lit(0.0)).alias("precipitation_total"),
                 F.max("dry").alias("dry_days_max"),
                 F.min(label)["biome"].alias("biome"))
            .withColumn("had_fire", F.lit(1)))


def daily_rollup(detections: DataFrame) -> DataFrame:
    """Daily fire facts per (week, municipality, state, year, month, day).

    Dry days and fire risk are median-imputed over the whole input first;
    measures are otherwise raw. Detection count, mean fire risk, summed raw
    precipitation (0 when nothing is left), maximum dry days, the modal
    biome (ties to the smallest label) and ``had_fire = 1``: the positive
    examples of the occurrence classifier.
    """
    return daily_facts(with_calendar(impute_median(detections)))


def place_month_totals(detections: DataFrame) -> DataFrame:
    """One pass: rows and coordinate sums per (municipality, state, biome,
    month), NULL kept as a value of each key. Biome, month and state counts
    and centroids all roll up from this table, which is bounded by places x
    biomes x 12 rather than by detections."""
    parsed = detections.withColumn("month", F.month(parse_pass_time("pass_time")))
    return parsed.groupBy("municipality", "state", "biome", "month").agg(
        F.count(F.lit(1)).alias("detections"),
        F.sum("latitude").alias("latitude_sum"), F.count("latitude").alias("latitude_n"),
        F.sum("longitude").alias("longitude_sum"), F.count("longitude").alias("longitude_n"))


def counts_from_totals(totals: DataFrame, key: str, ranked: bool = True) -> DataFrame:
    """Detections per non-NULL ``key`` from place-month totals, optionally ranked."""
    counts = (totals.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.sum("detections").alias("detections")))
    if not ranked:
        return counts
    order = Window.orderBy(F.col("detections").desc(), F.col(key).asc())
    return counts.withColumn("position", F.row_number().over(order))


def centroids_from_totals(totals: DataFrame) -> DataFrame:
    """Mean coordinates per (municipality, state, biome) from place-month totals."""
    keys = ["municipality", "state", "biome"]
    return (totals.where(_not_null(*keys)).groupBy(*keys)
            .agg(F.try_divide(F.sum("latitude_sum"), F.sum("latitude_n")).alias("latitude"),
                 F.try_divide(F.sum("longitude_sum"), F.sum("longitude_n")).alias("longitude"),
                 F.sum("detections").alias("detections")))
