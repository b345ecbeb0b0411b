"""Replay of the weekly risk map from what was known at each date.

Detections arrive late and change weekly facts, and with them the profiles a
forecast is made from. The replay doesn't repeat the rollup for every date: it
notes what each weekly row's values change by between one forecast date and the
next, and adds the changes up over time for every municipality.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyrocast.functions.calendar import utc_date
from pyrocast.functions.risk import risk_tier
from pyrocast.operators.cleaning import clean_detections
from pyrocast.operators.features import map_scoring_inputs
from pyrocast.operators.profiles import WEEK_NUMBER_ORDER
from pyrocast.schema import REGRESSION_FEATURES, WEEKLY_KEYS

FIRST_MONDAY, LAST_MONDAY = dt.date(2025, 1, 6), dt.date(2025, 12, 22)
# A score this close to a threshold, relative to it, counts as equal.
TOLERANCE = 1e-9
_MEANS = ("precipitation_total", "dry_days_max", "latitude", "longitude")


def monday(date: F.Column) -> F.Column:
    """The Monday of a date's week."""
    return F.date_sub(date, F.weekday(date))


def _weekly_changes(counted: DataFrame, first: dt.date) -> DataFrame:
    """By how much each weekly row's values change from one Monday to the next: one row for each Monday with new rows."""
    known_on = F.greatest(F.date_add(monday(utc_date("ingested_at")), 7), F.lit(first))
    loads = counted.withColumn("week_start", known_on).groupBy("week_start", *WEEKLY_KEYS).agg(
        F.sum("precipitation").alias("precipitation"), F.max("dry_days").alias("dry_days"),
        *[call(c).alias(f"{c}_{name}") for c in ("latitude", "longitude") for name, call in (("sum", F.sum), ("n", F.count))])
    by_load = Window.partitionBy(*WEEKLY_KEYS).orderBy("week_start")
    so_far = by_load.rowsBetween(Window.unboundedPreceding, 0)
    values = loads.withColumns({
        "precipitation_total": F.sum("precipitation").over(so_far), "dry_days_max": F.max("dry_days").over(so_far),
        **{c: F.try_divide(F.sum(f"{c}_sum").over(so_far), F.sum(f"{c}_n").over(so_far)) for c in ("latitude", "longitude")}})
    changes = {}
    for c in _MEANS:
        before = F.lag(c).over(by_load)
        changes[f"{c}_change"] = F.coalesce(F.col(c), F.lit(0.0)) - F.coalesce(before, F.lit(0.0))
        changes[f"{c}_rows"] = F.col(c).isNotNull().cast("int") - before.isNotNull().cast("int")
    return values.select("week_start", *WEEKLY_KEYS, *[value.alias(name) for name, value in changes.items()])


def known_profiles(detections: DataFrame, first: dt.date = FIRST_MONDAY, last: dt.date = LAST_MONDAY) -> DataFrame:
    """The municipality profile on every Monday from ``first`` to ``last``, from rows loaded before it (UTC).

    (week_start, municipality, month, biome, precipitation_total, dry_days_max,
    latitude, longitude); a municipality starts with its first weekly row."""
    counted = clean_detections(detections).dropna(subset=WEEKLY_KEYS)
    changes = _weekly_changes(counted, first).where(F.col("week_start") <= F.lit(last))
    steps = changes.groupBy("municipality", "week_start").agg(
        F.max(F.struct(*WEEK_NUMBER_ORDER)).alias("latest"),
        *[F.sum(f"{c}_{part}").alias(f"{c}_{part}") for c in _MEANS for part in ("change", "rows")])
    by_date = Window.partitionBy("municipality").orderBy("week_start")  # a row a Monday at most
    so_far = by_date.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.date_sub(F.lead("week_start").over(by_date), 7), F.lit(last))
    means = {c: F.try_divide(F.sum(f"{c}_change").over(so_far), F.sum(f"{c}_rows").over(so_far)) for c in _MEANS}
    profiles = steps.select("municipality", "week_start", until.alias("until"), F.max("latest").over(so_far).alias("latest"),
                            *[mean.alias(c) for c, mean in means.items()])
    weeks = F.explode(F.expr("sequence(week_start, until, INTERVAL 7 DAYS)"))
    return profiles.select(weeks.alias("week_start"), "municipality", "latest.month", "latest.biome", *_MEANS)


def backtest(detections: DataFrame, model, encoder: DataFrame, low: float, high: float,
             first: dt.date = FIRST_MONDAY, last: dt.date = LAST_MONDAY) -> DataFrame:
    """Each week's forecast for each municipality beside the fires that followed.

    Forecasts use what was loaded before the week's Monday; fires are those
    observed in the week, whenever they were loaded."""
    inputs = map_scoring_inputs(known_profiles(detections, first, last), encoder, F.date_sub("week_start", 1), ("week_start", "municipality"))
    forecast = model.predict(inputs, REGRESSION_FEATURES, "frp_predicted")
    counted = clean_detections(detections).dropna(subset=WEEKLY_KEYS).withColumn("week_start", monday(F.col("observed_at").cast("date")))
    actual = (counted.where(F.col("week_start").between(F.lit(first), F.lit(last))).groupBy("week_start", "municipality")
              .agg(F.count(F.lit(1)).alias("detections"), F.avg("frp").alias("frp_actual")))
    limits = [limit - abs(limit) * TOLERANCE for limit in (low, high)]
    return forecast.join(actual, ["week_start", "municipality"], "left").select(
        "week_start", "municipality", "precipitation_total", "dry_days_max", "frp_predicted",
        risk_tier("frp_predicted", *limits).alias("risk"), F.coalesce("detections", F.lit(0)).alias("detections"),
        "frp_actual", risk_tier("frp_actual", *limits).alias("risk_actual"))


def weekly_accuracy(replayed: DataFrame) -> DataFrame:
    """Per target week: forecasts with fires to compare, their mean absolute error and the share of right tiers."""
    return (replayed.where("frp_actual IS NOT NULL").groupBy("week_start")
            .agg(F.count(F.lit(1)).alias("compared"), F.avg(F.abs(F.col("frp_predicted") - F.col("frp_actual"))).alias("mae"),
                 F.avg((F.col("risk") == F.col("risk_actual")).cast("int")).alias("right_tiers")))
