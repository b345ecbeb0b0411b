"""Column names and schemas shared by the detection tables."""

from pyspark.sql import types as T

# Columns of the raw detection table, in table order.
DETECTION_COLUMNS = [
    "detection_id", "pass_time", "satellite", "country", "state", "municipality",
    "biome", "dry_days", "precipitation", "fire_risk", "industrial_area_id", "frp",
    "latitude", "longitude", "ingested_at", "source_file",
]

DETECTION_SCHEMA = T.StructType([
    T.StructField("detection_id", T.StringType()),
    T.StructField("pass_time", T.StringType()),
    T.StructField("satellite", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("municipality", T.StringType()),
    T.StructField("biome", T.StringType()),
    T.StructField("dry_days", T.DoubleType()),
    T.StructField("precipitation", T.DoubleType()),
    T.StructField("fire_risk", T.DoubleType()),
    T.StructField("industrial_area_id", T.LongType()),
    T.StructField("frp", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])

# Raw numeric measures summarised by the exploration reports.
NUMERIC_COLUMNS = [
    "dry_days", "precipitation", "fire_risk", "industrial_area_id", "frp",
    "latitude", "longitude",
]

# Keys of the weekly fact table.
WEEKLY_KEYS = ["week", "municipality", "state", "year", "month", "biome"]

# Keys of the daily fact table.
DAILY_KEYS = ["week", "municipality", "state", "year", "month", "day"]

# The regressor's features, in model order.
REGRESSION_FEATURES = [
    "month", "month_sin", "month_cos", "week_sin", "week_cos",
    "precipitation_total", "dry_days_max", "biome_code", "latitude", "longitude",
]

# The occurrence classifier's features, in model order.
CLASSIFICATION_FEATURES = [
    "month", "precipitation_total", "dry_days_max", "biome_code", "week_sin", "week_cos",
]

# Identity of a daily example (real or synthetic).
EXAMPLE_KEYS = ["municipality", "state", "year", "month", "day", "had_fire"]

WEEKLY_FACT_SCHEMA = T.StructType([
    T.StructField("week", T.IntegerType()),
    T.StructField("municipality", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("biome", T.StringType()),
    T.StructField("frp_mean", T.DoubleType()),
    T.StructField("frp_max", T.DoubleType()),
    T.StructField("precipitation_total", T.DoubleType()),
    T.StructField("dry_days_max", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

RISK_MAP_SCHEMA = T.StructType([
    T.StructField("municipality", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("biome", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("frp_predicted", T.DoubleType()),
    T.StructField("risk", T.StringType()),
    T.StructField("week_sin", T.DoubleType()),
    T.StructField("week_cos", T.DoubleType()),
    T.StructField("precipitation_total", T.DoubleType()),
    T.StructField("dry_days_max", T.DoubleType()),
])
