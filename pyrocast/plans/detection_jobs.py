"""Jobs over a data folder's detection table: cleaning, rollups, profiles, reports.

Each function takes ``(spark, folder)``, reads ``<folder>/hotspot_detections.parquet``
and returns the result as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyrocast.operators import cleaning, profiles, profiling, rollups, stats
from pyrocast.operators.features import biome_encoder as fit_biome_encoder
from pyrocast.operators.features import regression_feature_table as build_regression_features
from pyrocast.operators.ranking import observed_tiers
from pyrocast.session import ensure_checkpoint_dir
from pyrocast.sources.tables import read_detections


def _weekly(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.weekly_rollup(read_detections(spark, folder))


def stored_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly rollup, computed once and checkpointed, for jobs that read
    it more than once (encoder plus rows, thresholds plus rows); without it
    each use would rescan the detection table."""
    ensure_checkpoint_dir(spark)
    return _weekly(spark, folder).checkpoint(eager=True)


def count_by_biome(spark: SparkSession, folder: str) -> DataFrame:
    """Detections per biome, largest first."""
    return rollups.count_by_biome(read_detections(spark, folder))


def count_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Detections per calendar month, all years pooled."""
    return rollups.count_by_month(read_detections(spark, folder))


def count_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Detections per state, largest first."""
    return rollups.count_by_state(read_detections(spark, folder))


def municipality_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Mean coordinates per (municipality, state, biome)."""
    return rollups.municipality_centroids(read_detections(spark, folder))


def clean_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Every detection parsed, calendar-keyed and clamped."""
    return cleaning.clean_detections(read_detections(spark, folder))


def weekly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly fire facts per place and calendar week."""
    return _weekly(spark, folder)


def daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Daily fire facts per place and day: the classifier's positives."""
    return rollups.daily_rollup(read_detections(spark, folder))


def municipality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile per municipality name."""
    return profiles.municipality_profile(_weekly(spark, folder))


def place_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile per (municipality, state)."""
    return profiles.place_profile(_weekly(spark, folder))


def chronological_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile per municipality name, last month and biome by date."""
    return profiles.chronological_profile(_weekly(spark, folder))


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of the raw numeric columns, exact quartiles."""
    return profiling.describe_numeric(read_detections(spark, folder))


def approx_describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of the raw numeric columns, approximate quartiles."""
    return profiling.approx_describe_numeric(read_detections(spark, folder))


def daily_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlations of the four daily measures."""
    return stats.correlation_matrix(rollups.daily_rollup(read_detections(spark, folder)))


def fire_risk_quantile(spark: SparkSession, folder: str, p: float = 0.2) -> DataFrame:
    """The exact p-quantile of daily mean fire risk."""
    ensure_checkpoint_dir(spark)
    daily = rollups.daily_rollup(read_detections(spark, folder)).checkpoint(eager=True)
    return stats.column_quantile(daily, "fire_risk_mean", p)


def deduplicate_detections(spark: SparkSession, folder: str) -> DataFrame:
    """One row per detection id: its first delivery."""
    return cleaning.deduplicate_detections(read_detections(spark, folder))


def detection_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, NaN, negative and unparseable counts per raw column."""
    return profiling.detection_quality_report(read_detections(spark, folder))


def impute_dry_days_fire_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid dry days and fire risk replaced by the column's exact median."""
    return cleaning.impute_median(read_detections(spark, folder))


def sorted_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct states, municipalities and biomes."""
    return profiling.sorted_domains(read_detections(spark, folder))


def distinct_satellites(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct satellites (NULL included) with detection counts."""
    return profiling.distinct_values_with_counts(read_detections(spark, folder), "satellite")


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of the raw detection table."""
    return profiling.table_shape(read_detections(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type and present-value count per raw column."""
    return profiling.column_profile(read_detections(spark, folder))


def namesake_report(spark: SparkSession, folder: str) -> DataFrame:
    """Municipality names found in more than one state."""
    return profiling.namesake_report(read_detections(spark, folder))


def biome_encoder(spark: SparkSession, folder: str) -> DataFrame:
    """Biome labels of the weekly facts numbered from 0."""
    return fit_biome_encoder(_weekly(spark, folder))


def regression_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The regressor's features, label and year split per weekly fact."""
    return build_regression_features(stored_weekly(spark, folder))


def target_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of the training target before fitting."""
    features = build_regression_features(stored_weekly(spark, folder))
    return stats.target_distribution(features.where("split = 'train'"))


def risk_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Exact tier cut points from the training years."""
    return stats.risk_thresholds(stored_weekly(spark, folder))


def approx_risk_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate tier cut points from the training years."""
    return stats.approx_risk_thresholds(_weekly(spark, folder))


def observed_weekly_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Observed weekly intensity tiered against the training thresholds."""
    weekly = stored_weekly(spark, folder)
    return observed_tiers(weekly, stats.risk_thresholds(weekly))


def ingestion_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: rows, parseable, late-loaded and re-delivered rows."""
    return profiling.ingestion_report(read_detections(spark, folder))


def seasonal_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and P90 weekly FRP per biome and month over the training years."""
    return stats.seasonal_intensity(stored_weekly(spark, folder))
