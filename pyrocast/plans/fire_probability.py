"""The probability that a place has a fire next week.

The intensity forecast says how strong fires are where they occur; this job
says whether there will be one. It learns from every place and week, weeks
without fire included, and looks only at what was observed before a week.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyrocast.functions.calendar import cyclic, parse_pass_time
from pyrocast.ml import metrics, models
from pyrocast.ml.models import BoostingParams
from pyrocast.plans.backtest import monday
from pyrocast.sources import bundle as B

FIRST_WEEK = dt.date(2023, 1, 2)
TEST_FROM = dt.date(2025, 1, 1)
PLACE = ["municipality", "state"]
FEATURES = ["last_week", "weeks_4", "weeks_12", "fires_4", "year_ago", "share", "since", "week_sin", "week_cos"]
PARAMS = BoostingParams(trees=60, depth=4, rate=0.1)


def place_weeks(detections: DataFrame, as_of: dt.date) -> DataFrame:
    """Detections up to ``as_of`` by place and week with any: (municipality, state, week_start, fires, last_fire)."""
    seen = (detections.select(*PLACE, parse_pass_time("pass_time").cast("date").alias("date")).dropna()
            .where(F.col("date") <= F.lit(as_of)))
    return seen.groupBy(*PLACE, monday(F.col("date")).alias("week_start")).agg(F.count(F.lit(1)).alias("fires"), F.max("date").alias("last_fire"))


def weekly_examples(weeks: DataFrame, places: DataFrame, next_week: dt.date) -> DataFrame:
    """Every place in every week from the first to ``next_week``: whether it had fire, and features from earlier weeks only."""
    dates = F.expr(f"sequence(DATE'{FIRST_WEEK}', DATE'{next_week}', INTERVAL 7 DAYS)")
    grid = (places.select(*PLACE, F.explode(dates).alias("week_start")).join(weeks.drop("last_fire"), [*PLACE, "week_start"], "left")
            .withColumn("had_fire", F.col("fires").isNotNull().cast("int")).fillna(0, ["fires"]))
    in_order = Window.partitionBy(*PLACE).orderBy("week_start")  # a row a week, however many detections

    def before(weeks_back: int | None) -> Window:
        return in_order.rowsBetween(Window.unboundedPreceding if weeks_back is None else -weeks_back, -1)

    latest = F.max(F.when(F.col("had_fire") == 1, F.col("week_start"))).over(before(None))
    week_sin, week_cos = cyclic(F.weekofyear("week_start"), 52)
    return grid.withColumns({
        "last_week": F.lag("had_fire").over(in_order), "weeks_4": F.sum("had_fire").over(before(4)),
        "weeks_12": F.sum("had_fire").over(before(12)), "fires_4": F.log1p(F.sum("fires").over(before(4))),
        "year_ago": F.sum("had_fire").over(in_order.rowsBetween(-53, -51)), "share": F.avg("had_fire").over(before(None)),
        "since": F.datediff("week_start", latest), "week_sin": week_sin, "week_cos": week_cos})


def run_fire_probability(spark: SparkSession, detections: DataFrame, out_dir: str, as_of: dt.date,
                         params: BoostingParams = PARAMS) -> str:
    """Trains on the weeks of 2023 and 2024, tests on those of 2025 and ranks all places for next week.

    Weeks after ``as_of`` take no part. Writes ``examples``, ``model``,
    ``holdout_metrics`` (AUC and log loss, with the log loss of always
    predicting the training share) and ``ranking`` to ``out_dir``."""
    this_week = as_of - dt.timedelta(days=as_of.weekday())
    next_week = this_week + dt.timedelta(days=7)
    B.write_table(place_weeks(detections, as_of), out_dir, "place_weeks")
    weeks = B.read_table(spark, out_dir, "place_weeks")
    places = weeks.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("fire_weeks"), F.max("last_fire").alias("last_fire"))
    B.write_table(weekly_examples(weeks, places, next_week), out_dir, "examples")
    examples = B.read_table(spark, out_dir, "examples")
    ended = examples.where(F.date_add("week_start", 6) <= F.lit(as_of))
    train = ended.where(F.col("week_start") < F.lit(TEST_FROM))
    model = models.train_classifier(train, FEATURES, "had_fire", params, positive_weight=1.0)
    model.save(f"{out_dir}/model")

    test = ended.where((F.col("week_start") >= F.lit(TEST_FROM)) & (F.year("week_start") == TEST_FROM.year))
    B.write_table(models.predict_probability(model, test, FEATURES).select(*PLACE, "week_start", "had_fire", "probability"), out_dir, "test_scores")
    scores = B.read_table(spark, out_dir, "test_scores")
    share = train.agg(F.avg("had_fire")).first()[0]
    results = [metrics.roc_auc(scores), metrics.log_loss(scores), metrics.log_loss(scores.withColumn("probability", F.lit(share)))]
    B.write_table(spark.createDataFrame([tuple(result.first()[0] for result in results)], "auc double, log_loss double, share_log_loss double"),
                  out_dir, "holdout_metrics")

    scored = models.predict_probability(model, examples.where(F.col("week_start") == F.lit(next_week)), FEATURES)
    position = F.row_number().over(Window.orderBy(F.desc("probability"), *PLACE))  # a row a place
    B.write_table(scored.select(*PLACE, "week_start", "probability").join(places, PLACE).select(
        *PLACE, "week_start", "fire_weeks", "last_fire", "probability", position.alias("position")), out_dir, "ranking")
    return out_dir
