"""The published model bundle: a folder of Parquet tables, the model's trees and the risk-map CSV.

Layout under the bundle folder:

    model/            boosted-tree regressor (a table of nodes)
    biome_encoder/    (biome, code)
    biomes/           (biome) in code order
    features/         (position, feature): the model's ordered feature list
    thresholds/       (low, high)
    importances/      (feature, importance, position)
    holdout_metrics/  out-of-time error of the regressor
    place_month_totals/  rows and coordinate sums per (place, biome, month)
    count_by_biome/, count_by_month/, count_by_state/
    centroids/        (municipality, state, biome, latitude, longitude, detections)
    weekly_facts/     the weekly rollup the model was trained on
    profiles/         per-municipality profile the forecast is built from
    scoring_inputs/   next week's features per municipality
    risk_map/         CSV with a header row
    _manifest/        written last; its presence marks a complete bundle
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pyrocast.schema import RISK_MAP_SCHEMA

MANIFEST = "_manifest"


def write_table(df: DataFrame, root: str, name: str) -> None:
    """Write one bundle table as Parquet, replacing an earlier copy."""
    df.write.mode("overwrite").parquet(f"{root}/{name}")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}")


def write_risk_map(df: DataFrame, path: str) -> None:
    """Write the risk map as CSV with a header row (one file per task).

    Spark's CSV writer trims text by default; names are kept exactly, since
    'X' and 'X ' are different municipalities.
    """
    (df.select(*RISK_MAP_SCHEMA.fieldNames()).write.mode("overwrite").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_risk_map(spark: SparkSession, path: str) -> DataFrame:
    """Read a written risk map back with its declared schema."""
    return (spark.read.schema(RISK_MAP_SCHEMA).option("header", True)
            .option("enforceSchema", False).option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def write_manifest(spark: SparkSession, root: str, entries: dict[str, str]) -> None:
    """Mark the bundle complete; written after every other part."""
    rows = sorted(entries.items())
    spark.createDataFrame(rows, "key string, value string").coalesce(1) \
        .write.mode("overwrite").json(f"{root}/{MANIFEST}")


def read_manifest(spark: SparkSession, root: str) -> dict[str, str] | None:
    """The bundle's manifest, or None when the bundle is absent or incomplete."""
    try:
        rows = spark.read.schema("key string, value string").json(f"{root}/{MANIFEST}").collect()
    except AnalysisException:
        return None
    return {r["key"]: r["value"] for r in rows} if rows else None


@dataclass
class Bundle:
    """A published bundle restored for serving: model, lookups, thresholds and map."""

    root: str
    model: object
    biome_encoder: DataFrame
    biomes: DataFrame
    features: list[str]
    low: float
    high: float
    importances: DataFrame
    counts: dict[str, DataFrame]
    risk_map: DataFrame
    manifest: dict[str, str]


def load_bundle(spark: SparkSession, root: str) -> Bundle:
    """Restore a complete bundle; fails when the bundle has no manifest."""
    from pyrocast.ml.models import IntensityModel

    manifest = read_manifest(spark, root)
    if manifest is None:
        raise FileNotFoundError(f"no complete bundle at {root}")
    thresholds = read_table(spark, root, "thresholds").first()
    features = [r["feature"] for r in read_table(spark, root, "features").orderBy("position").collect()]
    return Bundle(
        root=root,
        model=IntensityModel.load(spark, f"{root}/model"),
        biome_encoder=read_table(spark, root, "biome_encoder"),
        biomes=read_table(spark, root, "biomes"),
        features=features,
        low=float(thresholds["low"]),
        high=float(thresholds["high"]),
        importances=read_table(spark, root, "importances"),
        counts={k: read_table(spark, root, f"count_by_{k}") for k in ("biome", "month", "state")},
        risk_map=read_risk_map(spark, f"{root}/risk_map"),
        manifest=manifest,
    )
