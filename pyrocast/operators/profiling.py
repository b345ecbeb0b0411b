"""Exploration reports over raw detections: shape, types, quality and summaries.

Each report is one scan: many conditional counts in a single ``agg``, then
``stack`` to one row per column. Only the schema and per-column summaries
(one row per column) reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyrocast.functions.calendar import parse_pass_time, utc_date
from pyrocast.functions.measures import is_present
from pyrocast.operators.quantiles import approx_quantiles, exact_quantiles
from pyrocast.schema import NUMERIC_COLUMNS

QUARTILES = (0.25, 0.5, 0.75)


def _sql_str(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _stack(df: DataFrame, labels: Sequence[str], value_cols: Sequence[Sequence[str]],
           names: Sequence[str]) -> DataFrame:
    """Turn one wide row into one row per label via ``stack``."""
    pieces = []
    for label, cols in zip(labels, value_cols):
        pieces.append(_sql_str(label))
        pieces.extend(f"`{c}`" for c in cols)
    expr = f"stack({len(labels)}, {', '.join(pieces)}) as ({', '.join(names)})"
    return df.selectExpr(expr)


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``row_count`` (all rows) and ``column_count``."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).withColumn(
        "column_count", F.lit(len(df.columns)).cast("int"))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: position from 1, Spark type name, and count of values
    that are neither NULL nor NaN."""
    fields = df.schema.fields
    present = []
    for i, f in enumerate(fields):
        cond = is_present(f.name) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) \
            else F.col(f.name).isNotNull()
        present.append(F.count_if(cond).alias(f"p{i}"))
    wide = df.agg(*present)
    pieces = ", ".join(f"{i + 1}, {_sql_str(f.name)}, {_sql_str(f.dataType.simpleString())}, p{i}"
                       for i, f in enumerate(fields))
    return wide.selectExpr(
        f"stack({len(fields)}, {pieces}) as (position, column_name, data_type, present)"
    ).withColumn("position", F.col("position").cast("int"))


def detection_quality_report(df: DataFrame, time_col: str = "pass_time",
                             skip: Sequence[str] = ("ingested_at", "source_file")) -> DataFrame:
    """Per column: rows, NULLs, NaNs (doubles), negatives (numbers; NaN is not
    negative) and, for the pass time, non-NULL text that does not parse."""
    fields = [f for f in df.schema.fields if f.name not in skip]
    aggs = [F.count(F.lit(1)).alias("rows")]
    cols = []
    for i, f in enumerate(fields):
        c = F.col(f.name)
        is_double = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        is_number = isinstance(f.dataType, T.NumericType)
        nan = F.count_if(F.isnan(c)) if is_double else F.lit(0).cast("long")
        neg = F.count_if((c < 0) & ~F.isnan(c)) if is_double else (
            F.count_if(c < 0) if is_number else F.lit(0).cast("long"))
        bad = F.count_if(c.isNotNull() & parse_pass_time(c).isNull()) if f.name == time_col \
            else F.lit(0).cast("long")
        aggs += [F.count_if(c.isNull()).alias(f"n{i}"), nan.alias(f"a{i}"),
                 neg.alias(f"g{i}"), bad.alias(f"b{i}")]
        cols.append(["rows", f"n{i}", f"a{i}", f"g{i}", f"b{i}"])
    wide = df.agg(*aggs)
    return _stack(wide, [f.name for f in fields], cols,
                  ["column_name", "rows", "nulls", "nan", "negative", "invalid"])


def _long_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value) for every present (non-NULL, non-NaN) numeric value."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in cols])).alias("kv")).select("kv.column_name", "kv.value")
    return long.where(is_present("value"))


def _moments(long: DataFrame) -> DataFrame:
    """Count, mean, std, min and max per column, in one pass."""
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))


def _summary(df: DataFrame, cols: Sequence[str], quartiles: DataFrame, moments: DataFrame) -> DataFrame:
    wide_q = quartiles.groupBy("column_name").agg(
        *[F.max(F.when(F.abs(F.col("p") - q) < 1e-12, F.col("quantile"))).alias(name)
          for q, name in zip(QUARTILES, ("p25", "p50", "p75"))])
    spark = df.sparkSession
    names = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, ord int")
    return (names.join(moments, "column_name", "left").join(wide_q, "column_name", "left")
            .select("column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                    "mean", "std", "min", "p25", "p50", "p75", "max"))


def describe_numeric(df: DataFrame, cols: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per numeric column.

    Raw values, sentinels included; NULL and NaN ignored. Quartiles are exact
    with linear interpolation, ranked within a narrow sketched range.
    """
    long = _long_numeric(df, cols)
    return _summary(df, cols, exact_quantiles(long, "value", QUARTILES, ["column_name"]), _moments(long))


def approx_describe_numeric(df: DataFrame, cols: Sequence[str] = NUMERIC_COLUMNS,
                            relative_error: float = 0.001) -> DataFrame:
    """As :func:`describe_numeric`, with quartiles from ``percentile_approx``
    (each a column value whose rank is within ``relative_error * count``)."""
    long = _long_numeric(df, cols)
    quartiles = approx_quantiles(long, "value", QUARTILES, ["column_name"], relative_error)
    return _summary(df, cols, quartiles, _moments(long))


def distinct_values_with_counts(df: DataFrame, col: str) -> DataFrame:
    """Each distinct value of ``col`` (NULL counting as one value) with its row count."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("detections"))


def sorted_domains(df: DataFrame, cols: Sequence[str] = ("state", "municipality", "biome")) -> DataFrame:
    """Distinct non-NULL values of each column, numbered from 1 in binary order.

    The numbering window partitions by domain and sees only the distinct
    values, whose number is bounded by real places, not by detections.
    """
    from pyspark.sql import Window
    tagged = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("domain"), F.col(c).alias("value")) for c in cols])).alias("d"))
    distinct = tagged.select("d.domain", "d.value").where(F.col("value").isNotNull()).distinct()
    order = Window.partitionBy("domain").orderBy("value")
    return distinct.withColumn("position", F.row_number().over(order))


def namesake_report(df: DataFrame) -> DataFrame:
    """Municipality names found in two or more states, with the sorted state
    list and the name's row count. Counts are pre-aggregated per (name, state)."""
    pairs = (df.where(F.col("municipality").isNotNull() & F.col("state").isNotNull())
             .groupBy("municipality", "state").agg(F.count(F.lit(1)).alias("rows")))
    return (pairs.groupBy("municipality")
            .agg(F.count(F.lit(1)).alias("states"),
                 F.array_sort(F.collect_list("state")).alias("state_list"),
                 F.sum("rows").alias("detections"))
            .where(F.col("states") >= 2))


# Days between pass and load from which a detection counts as loaded late.
LATE_AFTER_DAYS = 2


def ingestion_report(df: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per source file: rows, rows with a parseable pass time, rows loaded
    ``late_after_days`` or more days after the pass, the largest lag in days,
    and re-delivered rows (a detection id already delivered earlier, by
    ``ingested_at`` then file name, in this or another file).

    Days are calendar days between the pass date and the load date in UTC. The first delivery per id comes from a partial
    aggregate, joined back on the id.
    """
    parsed = df.withColumn("_observed", parse_pass_time("pass_time"))
    lag = F.datediff(utc_date("ingested_at"), F.to_date("_observed"))
    first = df.groupBy("detection_id").agg(F.min(F.struct("ingested_at", "source_file")).alias("_first"))
    tagged = parsed.join(first, "detection_id", "left").withColumn(
        "_again", F.struct("ingested_at", "source_file") > F.col("_first"))
    return tagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("_observed").alias("parsed"),
        F.count_if(lag >= late_after_days).alias("late"),
        F.max(lag).alias("max_lag_days"),
        F.count_if(F.col("_again")).alias("redelivered"))
