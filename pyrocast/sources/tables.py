"""Readers for the Parquet tables the jobs consume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DETECTIONS = "hotspot_detections"
EXPORTS = "detection_exports"
REQUESTS = "scenario_requests"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(folder, name))


def table_fingerprint(df: DataFrame) -> str:
    """Changes whenever the files behind ``df`` do: their paths, sizes and modification times."""
    files = df.select(F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("file")).distinct()
    count, total = files.agg(F.count("file"), F.sum(F.col("file").cast("decimal(38,0)"))).first()
    return f"{count}-{total}"


def read_detections(spark: SparkSession, folder: str) -> DataFrame:
    """The raw detection table, one row per delivered detection."""
    return read_table(spark, folder, DETECTIONS)


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Raw export-file lines: (file_name, line_no, line)."""
    return read_table(spark, folder, EXPORTS)


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    """What-if forecast requests."""
    return read_table(spark, folder, REQUESTS)
