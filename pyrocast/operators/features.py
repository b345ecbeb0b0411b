"""Label encoding and model feature tables.

Encoders are tiny lookup tables (one row per label) joined with a
size-checked broadcast, so encoding never shuffles the fact table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyrocast.functions.calendar import cyclic, next_week
from pyrocast.functions.measures import is_missing
from pyrocast.operators.broadcast import bounded_broadcast, broadcaster
from pyrocast.operators.stats import TEST_YEARS, TRAIN_YEARS
from pyrocast.schema import WEEKLY_KEYS

# Stand-in label for a missing category, encoded like any other value.
MISSING_LABEL = "<missing>"

# Where a what-if request with no municipality is placed.
DEFAULT_LATITUDE = -15.0
DEFAULT_LONGITUDE = -50.0

# What-if request defaults and valid ranges.
DEFAULT_PRECIPITATION = 30.0
DEFAULT_DRY_DAYS = 5
PRECIPITATION_RANGE = (0.0, 300.0)
DRY_DAYS_RANGE = (0, 365)


def fit_label_encoder(df: DataFrame, col: str, code_col: str = "code",
                      missing_label: str | None = None) -> DataFrame:
    """Distinct labels of ``col`` numbered from 0 in binary order: (col, code).

    NULL is dropped, or encoded as ``missing_label`` when one is given. The
    numbering window sees only the distinct labels.
    """
    labels = df.select(F.col(col) if missing_label is None
                       else F.coalesce(F.col(col), F.lit(missing_label)).alias(col))
    labels = labels.where(F.col(col).isNotNull()).distinct()
    return labels.withColumn(code_col, (F.row_number().over(Window.orderBy(col)) - 1).cast("int"))


def biome_encoder(weekly: DataFrame) -> DataFrame:
    """Biome labels of the weekly facts (all years) numbered from 0: (biome, code)."""
    return fit_label_encoder(weekly, "biome")


def apply_encoder(df: DataFrame, encoder: DataFrame, col: str, code_col: str,
                  missing_label: str | None = None) -> DataFrame:
    """Add ``code_col`` from a fitted encoder; a label it was not fitted on is an error, NULL stays NULL."""
    enc = encoder.select(F.col(encoder.columns[0]).alias("_label"),
                         F.col(encoder.columns[1]).alias(code_col))
    key = F.col(col) if missing_label is None else F.coalesce(F.col(col), F.lit(missing_label))
    unseen = F.when(F.col("_label").isNotNull(), F.raise_error(F.concat(F.lit(f"label of {col} without a code: "), "_label")).cast("int"))
    return (df.withColumn("_label", key).join(bounded_broadcast(enc), "_label", "left")
            .withColumn(code_col, F.coalesce(code_col, unseen)).drop("_label"))


def season_columns(month: str = "month", week: str = "week") -> dict[str, F.Column]:
    """Cyclic encodings of month (period 12) and week (period 52)."""
    m_sin, m_cos = cyclic(month, 12)
    w_sin, w_cos = cyclic(week, 52)
    return {"month_sin": m_sin, "month_cos": m_cos, "week_sin": w_sin, "week_cos": w_cos}


def regression_feature_table(weekly: DataFrame, encoder: DataFrame | None = None) -> DataFrame:
    """The regressor's ten ordered features and label per weekly fact.

    Rows of 2023-2025 only, with ``split`` 'train' (2023, 2024) or 'test'
    (2025). Week 53 encodes like week 1. Rows with a NULL coordinate stay.
    """
    encoder = encoder if encoder is not None else biome_encoder(weekly)
    years = list(TRAIN_YEARS) + list(TEST_YEARS)
    rows = weekly.where(F.col("year").isin(years))
    rows = apply_encoder(rows, encoder, "biome", "biome_code").withColumns(season_columns())
    split = F.when(F.col("year").isin(list(TRAIN_YEARS)), F.lit("train")).otherwise(F.lit("test"))
    return rows.select(*WEEKLY_KEYS, split.alias("split"), "month_sin", "month_cos", "week_sin",
                       "week_cos", "precipitation_total", "dry_days_max", "biome_code",
                       "latitude", "longitude", F.col("frp_mean").alias("label"))


def target_week(as_of: dt.date | F.Column) -> F.Column:
    """Next week's number after the ISO week of ``as_of`` (51->52, 52->1, 53->2)."""
    return next_week(F.weekofyear(as_of if isinstance(as_of, F.Column) else F.lit(as_of)))


def map_scoring_inputs(profiles: DataFrame, encoder: DataFrame, as_of: dt.date | F.Column,
                       keys: tuple[str, ...] = ("municipality",)) -> DataFrame:
    """Next week's ten model features per profile row.

    The target week comes from ``as_of``, one date or a column; the month stays the profile's
    last-seen month; the weather and place features are the profile's means.
    """
    rows = profiles.withColumn("target_week", target_week(as_of))
    rows = apply_encoder(rows, encoder, "biome", "biome_code")
    rows = rows.withColumns(season_columns("month", "target_week"))
    return rows.select(*keys, "target_week", "month", "month_sin", "month_cos", "week_sin",
                       "week_cos", "precipitation_total", "dry_days_max", "biome_code",
                       "latitude", "longitude")


def map_places(centroids: DataFrame, profiles: DataFrame) -> DataFrame:
    """One place per municipality name with a profile: state, biome and
    coordinates of its centroid with the smallest (state, biome)."""
    first = F.min_by(F.struct("state", "biome", "latitude", "longitude"), F.struct("state", "biome"))
    chosen = centroids.groupBy("municipality").agg(first.alias("_c")).select(
        "municipality", "_c.state", "_c.biome", "_c.latitude", "_c.longitude")
    return chosen.join(profiles.select("municipality"), "municipality", "inner")


def scenario_validation(requests: DataFrame, places: DataFrame, encoder: DataFrame) -> DataFrame:
    """Validate what-if requests, apply defaults, resolve place and biome.

    Checks in order (first failure names the status): missing date, unknown
    municipality (exact text), unknown biome (exact label), precipitation
    outside [0, 300], dry days outside [0, 365]; else 'ok'. NULL
    precipitation means 30 and NULL dry days 5. A request with no
    municipality sits at (-15, -50) with the first biome; a request with no
    biome takes its place's biome, or the first biome if that has no code.
    Columns other than ``request_id`` and ``status`` are NULL unless 'ok'.
    """
    enc = encoder.select(F.col("biome").alias("_label"), F.col("code").alias("_code"))
    hint = broadcaster(enc)
    first = enc.where(F.col("_code") == 0).first()
    first_label = F.lit(first["_label"] if first else None).cast("string")
    place = places.select(F.col("municipality").alias("_place"), F.col("state").alias("_state"),
                          F.col("biome").alias("_place_biome"),
                          F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    r = (requests
         .join(bounded_broadcast(place), F.col("municipality") == F.col("_place"), "left")
         .join(hint(enc.withColumnRenamed("_label", "_req_label")
                           .withColumnRenamed("_code", "_req_code")),
               F.col("biome") == F.col("_req_label"), "left")
         .join(hint(enc.withColumnRenamed("_label", "_pb_label")
                           .withColumnRenamed("_code", "_pb_code")),
               F.col("_place_biome") == F.col("_pb_label"), "left")
         .withColumn("_first", first_label))
    precipitation = F.coalesce(F.col("precipitation").cast("double"), F.lit(DEFAULT_PRECIPITATION))
    dry_days = F.coalesce(F.col("dry_days").cast("int"), F.lit(DEFAULT_DRY_DAYS))
    lo_p, hi_p = PRECIPITATION_RANGE
    lo_d, hi_d = DRY_DAYS_RANGE
    status = (F.when(F.col("target_date").isNull(), F.lit("missing_date"))
              .when(F.col("municipality").isNotNull() & F.col("_place").isNull(), F.lit("unknown_municipality"))
              .when(F.col("biome").isNotNull() & F.col("_req_label").isNull(), F.lit("unknown_biome"))
              .when(is_missing(precipitation) | (precipitation < lo_p) | (precipitation > hi_p),
                    F.lit("precipitation_out_of_range"))
              .when((dry_days < lo_d) | (dry_days > hi_d), F.lit("dry_days_out_of_range"))
              .otherwise(F.lit("ok")))
    place_biome = F.when(F.col("_pb_code").isNotNull(), F.col("_place_biome")).otherwise(F.col("_first"))
    biome = F.when(F.col("biome").isNotNull(), F.col("biome")).when(
        F.col("municipality").isNull(), F.col("_first")).otherwise(place_biome)
    ok = F.col("status") == "ok"

    def only_ok(c: F.Column) -> F.Column:
        return F.when(ok, c)

    out = r.withColumn("status", status)
    out = out.withColumn("_biome", biome)
    out = out.join(hint(enc.withColumnRenamed("_label", "_b_label")
                               .withColumnRenamed("_code", "_b_code")),
                   F.col("_biome") == F.col("_b_label"), "left")
    return out.select(
        "request_id", "status",
        only_ok(F.coalesce(F.col("_lat"), F.when(F.col("municipality").isNull(), F.lit(DEFAULT_LATITUDE))))
        .alias("latitude"),
        only_ok(F.coalesce(F.col("_lon"), F.when(F.col("municipality").isNull(), F.lit(DEFAULT_LONGITUDE))))
        .alias("longitude"),
        only_ok(F.col("_biome")).alias("biome"),
        only_ok(F.col("_b_code")).cast("int").alias("biome_code"),
        only_ok(precipitation).alias("precipitation"),
        only_ok(dry_days).alias("dry_days"),
        only_ok(F.weekofyear("target_date")).alias("week"),
        only_ok(F.month("target_date")).alias("month"))


def scenario_features(validated: DataFrame) -> DataFrame:
    """The regressor's ten features for validated requests (NULL unless 'ok')."""
    rows = validated.withColumns(season_columns("month", "week"))
    return rows.withColumns({
        "precipitation_total": F.col("precipitation").cast("double"),
        "dry_days_max": F.col("dry_days").cast("double"),
    })
