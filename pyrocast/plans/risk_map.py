"""Train the weekly intensity regressor and publish next week's risk map.

``publish_risk_map`` is the batch entry point: detections in, a bundle
folder out (model, encoder, thresholds, importances, counts, the risk map
CSV). Downstream jobs (KPIs, rankings, what-if scoring, rescoring) read
that bundle instead of retraining.

The plan reads the detections twice: one pass feeds the weekly rollup,
which is written once to the bundle and read back, so the encoder, feature
table, thresholds and profile all start from a stored table; a second pass
builds per-(place, biome, month) totals, from which the biome, month and
state counts and the centroids roll up.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrocast.functions.risk import risk_tier
from pyrocast.ml import importance, metrics, models, trees
from pyrocast.ml.models import REGRESSOR_PARAMS, BoostingParams
from pyrocast.operators import rollups
from pyrocast.operators.features import (biome_encoder, map_places, map_scoring_inputs,
                                         regression_feature_table)
from pyrocast.operators.profiles import municipality_profile, place_profile
from pyrocast.operators.stats import risk_thresholds, threshold_values
from pyrocast.schema import REGRESSION_FEATURES
from pyrocast.session import work_root
from pyrocast.sources import bundle as B
from pyrocast.sources.tables import read_detections, table_fingerprint

# Forecast date used when none is given: the day after the detections end,
# so the map forecasts the first week of 2026.
DEFAULT_AS_OF = dt.date(2025, 12, 31)

# Version of the bundle layout; part of the reuse key, so a changed layout
# is republished rather than misread.
BUNDLE_FORMAT = 5


def publish_risk_map(spark: SparkSession, detections: DataFrame, out_dir: str,
                     as_of: dt.date = DEFAULT_AS_OF,
                     params: BoostingParams = REGRESSOR_PARAMS) -> str:
    """Train on 2023-2024 weekly facts, evaluate on 2025, score next week per
    municipality and write the bundle to ``out_dir``. Returns ``out_dir``."""
    weekly_path = f"{out_dir}/weekly_facts"
    rollups.weekly_rollup(detections).write.mode("overwrite").parquet(weekly_path)
    weekly = spark.read.parquet(weekly_path)

    encoder = biome_encoder(weekly)
    B.write_table(encoder, out_dir, "biome_encoder")
    encoder = B.read_table(spark, out_dir, "biome_encoder")
    B.write_table(encoder.orderBy("code").select("biome"), out_dir, "biomes")
    B.write_table(spark.createDataFrame(list(enumerate(REGRESSION_FEATURES, 1)),
                                        "position int, feature string"), out_dir, "features")

    features = regression_feature_table(weekly, encoder)
    train = features.where(F.col("split") == "train")
    test = features.where(F.col("split") == "test")
    model = models.train_regressor(train, REGRESSION_FEATURES, "label", params)
    model.save(f"{out_dir}/model")

    B.write_table(risk_thresholds(weekly), out_dir, "thresholds")
    low, high = threshold_values(B.read_table(spark, out_dir, "thresholds"))

    scored_test = model.predict(test, REGRESSION_FEATURES)
    holdout = metrics.regression_metrics(scored_test).withColumnRenamed("rows", "test_rows")
    train_rows = train.agg(F.count(F.lit(1)).alias("train_rows"))
    B.write_table(train_rows.withColumn("_one", F.lit(1)).join(
        holdout.withColumn("_one", F.lit(1)), "_one").select(
        "train_rows", "test_rows", "mae", "rmse", "r2", "mean_actual", "mean_predicted"),
        out_dir, "holdout_metrics")

    B.write_table(importance.gain_importance(spark, f"{out_dir}/model/trees", REGRESSION_FEATURES),
                  out_dir, "importances")
    B.write_table(rollups.place_month_totals(detections), out_dir, "place_month_totals")
    totals = B.read_table(spark, out_dir, "place_month_totals")
    B.write_table(rollups.counts_from_totals(totals, "biome"), out_dir, "count_by_biome")
    B.write_table(rollups.counts_from_totals(totals, "month", ranked=False), out_dir, "count_by_month")
    B.write_table(rollups.counts_from_totals(totals, "state"), out_dir, "count_by_state")
    B.write_table(rollups.centroids_from_totals(totals), out_dir, "centroids")

    B.write_table(municipality_profile(weekly), out_dir, "profiles")
    profile = B.read_table(spark, out_dir, "profiles")
    B.write_table(map_scoring_inputs(profile, encoder, as_of), out_dir, "scoring_inputs")
    inputs = B.read_table(spark, out_dir, "scoring_inputs")
    places = map_places(B.read_table(spark, out_dir, "centroids"), profile)
    B.write_risk_map(score_map(model, places, inputs, ["municipality"], low, high),
                     f"{out_dir}/risk_map")

    B.write_manifest(spark, out_dir, {"as_of": as_of.isoformat(), "params": repr(params.as_dict())})
    return out_dir


def score_map(model, places: DataFrame, inputs: DataFrame, keys: list[str],
              low: float, high: float) -> DataFrame:
    """Join places to their scored next-week features and tier the score."""
    scored = model.predict(inputs, REGRESSION_FEATURES, "frp_predicted")
    return (places.join(scored.select(*keys, "frp_predicted", "week_sin", "week_cos",
                                      "precipitation_total", "dry_days_max"), keys, "inner")
            .withColumn("risk", risk_tier("frp_predicted", low, high)))


def bundle_folder(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                  params: BoostingParams = REGRESSOR_PARAMS) -> str:
    """The bundle for (input folder, as_of, params), published on first use.

    Bundles live under the shared work folder; a complete bundle (one with
    a manifest) is reused, so every downstream job scores with the same model.
    """
    key = hashlib.sha256(f"{BUNDLE_FORMAT}|{table_fingerprint(read_detections(spark, folder))}|{as_of}|{params}"
                         .encode()).hexdigest()[:16]
    root = f"{work_root(spark)}/bundles/{key}"
    if B.read_manifest(spark, root) is None:
        publish_risk_map(spark, read_detections(spark, folder), root, as_of, params)
    return root


def published_map(spark: SparkSession, root: str) -> DataFrame:
    """The risk map of a bundle, read back from its CSV."""
    return B.read_risk_map(spark, f"{root}/risk_map")


def place_risk_map(spark: SparkSession, root: str, detections: DataFrame | None = None,
                   as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Next week's forecast per (municipality, state), namesakes kept apart.

    Same model, encoder and thresholds as the published map; features come
    from the (municipality, state) profile, and place attributes from the
    pair's centroid with the smallest biome.
    """
    model = models.IntensityModel.load(spark, f"{root}/model")
    low, high = threshold_values(B.read_table(spark, root, "thresholds"))
    weekly = B.read_table(spark, root, "weekly_facts")
    encoder = B.read_table(spark, root, "biome_encoder")
    centroids = (rollups.municipality_centroids(detections) if detections is not None
                 else B.read_table(spark, root, "centroids"))
    profile = place_profile(weekly)
    inputs = map_scoring_inputs(profile, encoder, as_of, ("municipality", "state"))
    first = F.min_by(F.struct("biome", "latitude", "longitude"), F.col("biome"))
    places = (centroids.groupBy("municipality", "state").agg(first.alias("_c"))
              .select("municipality", "state", "_c.biome", "_c.latitude", "_c.longitude"))
    places = places.join(profile.select("municipality", "state"), ["municipality", "state"], "inner")
    return score_map(model, places, inputs, ["municipality", "state"], low, high)


def rescore_published_map(spark: SparkSession, root: str) -> DataFrame:
    """Reload a bundle and its risk map CSV, rescore each map row's features.

    Reads nothing but the bundle: the model, the biome encoder, the stored
    profiles and forecast date (to rebuild next week's features) and the CSV.
    ``rescored`` must equal the published ``frp_predicted``.
    """
    model = models.IntensityModel.load(spark, f"{root}/model")
    risk_map = published_map(spark, root)
    encoder = B.read_table(spark, root, "biome_encoder")
    as_of = dt.date.fromisoformat(B.read_manifest(spark, root)["as_of"])
    inputs = map_scoring_inputs(B.read_table(spark, root, "profiles"), encoder, as_of)
    rescored = model.predict(inputs, REGRESSION_FEATURES, "rescored")
    return (risk_map.select("municipality", "frp_predicted", "risk")
            .join(rescored.select("municipality", "rescored"), "municipality", "left"))


def validation_curve(spark: SparkSession, root: str) -> DataFrame:
    """Test RMSE after each boosting round of the bundle's regressor."""
    model = models.IntensityModel.load(spark, f"{root}/model")
    weekly = B.read_table(spark, root, "weekly_facts")
    encoder = B.read_table(spark, root, "biome_encoder")
    test = regression_feature_table(weekly, encoder).where(F.col("split") == "test")
    return trees.round_rmse(model.trees.ensemble, test, REGRESSION_FEATURES, "label", model.log_target)
