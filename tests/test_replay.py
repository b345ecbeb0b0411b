"""The replayed risk map and the fire probability against direct computation."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyrocast.operators.features import biome_encoder, map_scoring_inputs
from pyrocast.operators.rollups import weekly_rollup
from pyrocast.plans import backtest, model_jobs


class Rain:
    """Stands in for the regressor: forecasts the rain and the target week."""

    def predict(self, df, features, out):
        return df.withColumn(out, F.col("precipitation_total") + F.round(F.col("week_sin"), 6))


def test_forecast_date_sets_the_target_week(spark, small):
    weeks = [model_jobs.map_scoring_inputs(spark, small, date).first().target_week for date in (dt.date(2025, 6, 4), dt.date(2025, 12, 31))]
    assert weeks == [24, 2]
