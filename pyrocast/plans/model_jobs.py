"""Jobs over a data folder for forecasting, what-if scoring, sampling,
classification and export ingestion.

Each function takes ``(spark, folder)``. Model-dependent jobs share one
published bundle per (folder, as_of, parameters), trained on first use and
reused afterwards, so the KPIs, rankings and what-if scores all come from
the model that drew the map.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrocast.operators import profiling, ranking, rollups
from pyrocast.operators.features import (biome_encoder, map_places, map_scoring_inputs as scoring_inputs,
                                         scenario_validation as validate_requests)
from pyrocast.operators.profiles import municipality_profile
from pyrocast.operators.sampling import (exact_sample,
                                         stratified_split as split_examples,
                                         synthesize_negatives as add_negatives)
from pyrocast.operators.smote import smote
from pyrocast.plans import backtest, fire_probability, occurrence, risk_map, scenarios
from pyrocast.plans.detection_jobs import stored_weekly
from pyrocast.plans.weekly_upsert import WeeklyFactStore
from pyrocast.schema import CLASSIFICATION_FEATURES, EXAMPLE_KEYS
from pyrocast.session import ensure_checkpoint_dir, new_work_folder, work_root
from pyrocast.sources import bundle as B
from pyrocast.sources import exports
from pyrocast.sources.tables import read_detections, read_exports, read_requests


def _bundle(spark: SparkSession, folder: str, as_of: dt.date = risk_map.DEFAULT_AS_OF) -> str:
    return risk_map.bundle_folder(spark, folder, as_of)


def train_risk_map_job(spark: SparkSession, folder: str, as_of: dt.date = risk_map.DEFAULT_AS_OF) -> DataFrame:
    """Publish (or reuse) the bundle for the week after ``as_of`` and return the risk map read back from its CSV."""
    return risk_map.published_map(spark, _bundle(spark, folder, as_of))


def regressor_holdout_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-time (2025) error of the published regressor."""
    return B.read_table(spark, _bundle(spark, folder), "holdout_metrics")


def regressor_validation_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Test RMSE after each boosting round."""
    return risk_map.validation_curve(spark, _bundle(spark, folder))


def regressor_gain_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Share of total split gain per regressor feature."""
    return B.read_table(spark, _bundle(spark, folder), "importances")


def state_risk_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Municipality, high-tier and low-tier counts per state and nationally."""
    return ranking.state_risk_kpis(train_risk_map_job(spark, folder))


def priority_ranking(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top-k municipalities by predicted intensity, nationally and per state."""
    return ranking.priority_ranking(train_risk_map_job(spark, folder), k)


def reload_bundle_and_rescore(spark: SparkSession, folder: str) -> DataFrame:
    """Rescore the published map from nothing but the saved bundle and CSV."""
    return risk_map.rescore_published_map(spark, _bundle(spark, folder))


def place_risk_map(spark: SparkSession, folder: str, as_of: dt.date = risk_map.DEFAULT_AS_OF) -> DataFrame:
    """The forecast per (municipality, state) for the week after ``as_of``, written as CSV too."""
    root = _bundle(spark, folder, as_of)
    out = risk_map.place_risk_map(spark, root, read_detections(spark, folder), as_of)
    path = new_work_folder(spark, "place-risk-map")
    B.write_risk_map(out, path)
    return B.read_risk_map(spark, path).select(
        "municipality", "state", "biome", "latitude", "longitude", "frp_predicted", "risk",
        "week_sin", "week_cos", "precipitation_total", "dry_days_max")


def score_scenario_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Score the folder's what-if requests with the published bundle."""
    root = _bundle(spark, folder)
    scored = scenarios.score_requests(spark, read_requests(spark, folder), root)
    path = new_work_folder(spark, "scored-requests")
    scenarios.write_scored_requests(scored, path)
    return spark.read.parquet(path)


def map_scoring_inputs(spark: SparkSession, folder: str, as_of: dt.date = risk_map.DEFAULT_AS_OF) -> DataFrame:
    """Features per municipality for the week after ``as_of`` (no model needed)."""
    weekly = stored_weekly(spark, folder)
    return scoring_inputs(municipality_profile(weekly), biome_encoder(weekly), as_of)


def risk_map_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the weekly map through 2025; accuracy by week is written beside the result as ``accuracy``."""
    published = B.load_bundle(spark, _bundle(spark, folder))
    out = new_work_folder(spark, "backtest")
    replayed = backtest.backtest(read_detections(spark, folder), published.model, published.biome_encoder, published.low, published.high)
    B.write_table(replayed, out, "forecasts")
    replayed = B.read_table(spark, out, "forecasts")
    B.write_table(backtest.weekly_accuracy(replayed), out, "accuracy")
    return replayed


def weekly_fire_probability_job(spark: SparkSession, folder: str, as_of: dt.date = risk_map.DEFAULT_AS_OF) -> DataFrame:
    """All places ranked by their probability of fire in the week after ``as_of``."""
    out = fire_probability.run_fire_probability(spark, read_detections(spark, folder), new_work_folder(spark, "fire-probability"), as_of)
    return B.read_table(spark, out, "ranking")


def scenario_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validated what-if requests with places, biome codes and calendar features."""
    detections = read_detections(spark, folder)
    weekly = stored_weekly(spark, folder)
    encoder = biome_encoder(weekly).checkpoint(eager=True)
    places = map_places(rollups.municipality_centroids(detections), municipality_profile(weekly))
    return validate_requests(read_requests(spark, folder), places, encoder)


def _examples(spark: SparkSession, folder: str) -> DataFrame:
    return occurrence.examples_from(read_detections(spark, folder), occurrence.SEED)


def synthesize_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Daily positives of the whole table plus one synthetic twin each."""
    ensure_checkpoint_dir(spark)
    positives = rollups.daily_rollup(read_detections(spark, folder)).checkpoint(eager=True)
    return add_negatives(positives, occurrence.SEED)


def classification_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The classifier's encoded features for every real and synthetic day."""
    return _examples(spark, folder)


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """80/20 split per class of the whole table's examples."""
    return split_examples(_examples(spark, folder)).select(*EXAMPLE_KEYS[:5], "had_fire", "split")


def _split_written(spark: SparkSession, folder: str) -> str:
    path = f"{work_root(spark)}/split-{uuid.uuid4().hex[:12]}"
    split_examples(_examples(spark, folder)).write.parquet(path)
    return path


def smote_oversample(spark: SparkSession, folder: str) -> DataFrame:
    """The training part oversampled to balanced classes."""
    split = spark.read.parquet(_split_written(spark, folder))
    train = split.where(F.col("split") == "train")
    return smote(train, "had_fire", CLASSIFICATION_FEATURES, 5, occurrence.SEED, EXAMPLE_KEYS)


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per class for all examples, train, test and oversampled train."""
    split = spark.read.parquet(_split_written(spark, folder))
    oversampled = smote(split.where(F.col("split") == "train"), "had_fire", CLASSIFICATION_FEATURES,
                        5, occurrence.SEED, EXAMPLE_KEYS)
    return occurrence.class_balance(split.drop("split"), split, oversampled)


def detection_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly 1% of detections, seeded."""
    return exact_sample(read_detections(spark, folder), occurrence.SAMPLE_FRACTION, occurrence.SEED)


def occurrence_classifier_job(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out examples of the fire/no-fire classifier with their probabilities."""
    root = occurrence.occurrence_folder(spark, folder)
    return B.read_table(spark, root, "test_scores").select(
        "municipality", "state", "year", "month", "day", "week", "had_fire", "probability")


def classifier_holdout_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """ROC AUC and log loss of the classifier on its held-out examples."""
    return B.read_table(spark, occurrence.occurrence_folder(spark, folder), "holdout_metrics")


def classifier_split_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Internal tree nodes per classifier feature."""
    return occurrence.split_importance(spark, occurrence.occurrence_folder(spark, folder))


def notebook_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """First look at a seeded 1% sample: per column its type and present
    count, the sample's shape, and summary statistics for numeric columns."""
    sample = exact_sample(read_detections(spark, folder), occurrence.SAMPLE_FRACTION, occurrence.SEED)
    path = f"{work_root(spark)}/profile-sample-{uuid.uuid4().hex[:12]}"
    sample.write.parquet(path)
    sample = spark.read.parquet(path)
    shape = profiling.table_shape(sample).first()
    columns = profiling.column_profile(sample)
    stats = profiling.describe_numeric(sample)
    return (columns.join(stats, "column_name", "left")
            .withColumn("sample_rows", F.lit(shape["row_count"]))
            .withColumn("sample_columns", F.lit(shape["column_count"]))
            .orderBy("position"))


def ingest_detection_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Typed detections from the raw export lines; malformed lines quarantined."""
    good, quarantine = exports.ingest_lines(read_exports(spark, folder))
    out = f"{work_root(spark)}/ingest-{uuid.uuid4().hex[:12]}"
    exports.write_ingested(good, quarantine, out)
    return spark.read.parquet(f"{out}/detections")


def export_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: header, BOM and line outcomes."""
    return exports.export_file_audit(read_exports(spark, folder))


def weekly_facts_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge detections, a year of loads after the other, into a stored weekly table; re-applying is a no-op."""
    store = WeeklyFactStore(spark, f"{work_root(spark)}/weekly-store-{uuid.uuid4().hex[:12]}")
    detections = read_detections(spark, folder)
    years = detections.select(F.year("ingested_at").alias("year")).distinct().orderBy("year").collect()
    for row in years:
        store.apply(detections.where(F.year("ingested_at") == row["year"]))
    store.apply(detections)
    return store.facts()
