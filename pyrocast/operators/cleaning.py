"""Row-level preparation of raw detections: parse, clamp, impute, deduplicate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyrocast.functions.calendar import calendar_columns, parse_pass_time
from pyrocast.functions.measures import clamp_nonnegative, invalid_to_null
from pyrocast.operators.quantiles import exact_quantiles

# Measures clamped to zero when negative, NULL or NaN before the weekly rollup.
CLAMPED_MEASURES = ("dry_days", "precipitation", "frp")

# Measures the occurrence classifier marks missing when invalid, then fills with the median.
IMPUTED_MEASURES = ("dry_days", "fire_risk")

CLEAN_COLUMNS = [
    "detection_id", "observed_at", "year", "month", "day", "week", "satellite", "country",
    "state", "municipality", "biome", "dry_days", "precipitation", "fire_risk",
    "industrial_area_id", "frp", "latitude", "longitude", "ingested_at", "source_file",
]


def with_calendar(df: DataFrame, time_col: str = "pass_time") -> DataFrame:
    """Add ``observed_at`` (parsed pass time) and its year, month, day and ISO week."""
    df = df.withColumn("observed_at", parse_pass_time(time_col))
    return df.withColumns(calendar_columns("observed_at"))


def clamp_measures(df: DataFrame, cols: Sequence[str] = CLAMPED_MEASURES) -> DataFrame:
    """Negative, NULL or NaN measures become 0."""
    return df.withColumns({c: clamp_nonnegative(c) for c in cols})


def clean_detections(detections: DataFrame) -> DataFrame:
    """Prepare every detection for the weekly rollup and the intensity model.

    One row per input row: the pass time parsed to ``observed_at`` with its
    calendar keys (all NULL when the text does not parse), and dry days,
    precipitation and FRP clamped to be non-negative. Text passes through
    untouched.
    """
    return clamp_measures(with_calendar(detections)).select(*CLEAN_COLUMNS)


def impute_median(df: DataFrame, cols: Sequence[str] = IMPUTED_MEASURES) -> DataFrame:
    """Invalid values (negative, NULL, NaN) become missing, then take the
    column's exact median over its valid values in all rows.

    A column with no valid values stays NULL. The medians are computed with
    the distributed exact quantile in one pass over all columns, then
    applied as literals (one number per column reaches the Spark driver).
    """
    cleaned = df.withColumns({c: invalid_to_null(c) for c in cols})
    long = cleaned.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("kv"))
    medians = {r["column_name"]: r["quantile"] for r in exact_quantiles(
        long.select("kv.column_name", "kv.value"), "value", [0.5], ["column_name"]).collect()}
    return cleaned.withColumns({c: F.coalesce(F.col(c), F.lit(medians.get(c)).cast("double")) for c in cols})


def deduplicate_detections(detections: DataFrame, key: str = "detection_id",
                           first_by: Sequence[str] = ("ingested_at", "source_file")) -> DataFrame:
    """Keep one row per detection id: the first delivery.

    The kept row has the earliest ``ingested_at``, then the smallest
    ``source_file``, then the smallest remaining columns left to right (NULL
    first, NaN above every number, text in binary order), so the result does
    not depend on input order. ``min`` over a struct is a partial aggregate,
    so repeats of one hot id collapse before the shuffle.
    """
    columns = detections.columns
    rest = [c for c in columns if c != key and c not in first_by]
    order = list(first_by) + rest
    packed = F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate(order)])
    firsts = detections.groupBy(key).agg(F.min(packed).alias("_first"))
    return firsts.select(
        *[F.col(key) if c == key else F.col(f"_first._{order.index(c)}").alias(c) for c in columns])
