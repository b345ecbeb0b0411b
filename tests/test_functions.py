import datetime as dt
import math

from pyspark.sql import functions as F

from pyrocast.functions.calendar import calendar_columns, cyclic, next_week, parse_pass_time
from pyrocast.functions.keyed_random import keyed_uniform
from pyrocast.functions.measures import clamp_nonnegative, flag_positive, invalid_to_null


def test_parse_pass_time_accepts_only_real_strict_timestamps(spark):
    texts = ["2024-12-30 12:00:00", "2024-02-30 10:00:00", "2024-2-3 01:02:03", "12/01/2024 10:00",
             "", None, "2024-01-01 24:00:00", "2024-01-01 10:00:60", " 2024-01-01 10:00:00",
             "not a date", "2024-02-29 23:59:59", "2024-01-02 10:00:00\n"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_pass_time("s")).collect()]
    assert got == [dt.datetime(2024, 12, 30, 12), None, None, None, None, None, None, None, None,
                   None, dt.datetime(2024, 2, 29, 23, 59, 59), None]


def test_iso_week_pairs_with_calendar_year(spark):
    df = spark.createDataFrame([("2024-12-30 12:00:00",), ("2023-01-01 12:00:00",), ("2025-01-01 12:00:00",)],
                               "s string")
    rows = df.select(parse_pass_time("s").alias("t")).select(
        *[c.alias(k) for k, c in calendar_columns("t").items()]).collect()
    assert [(r.year, r.month, r.week) for r in rows] == [(2024, 12, 1), (2023, 1, 52), (2025, 1, 1)]


def test_clamp_and_invalid_to_null(spark):
    df = spark.createDataFrame([(-1.0,), (None,), (float("nan"),), (2.0,)], "x double")
    assert [r[0] for r in df.select(clamp_nonnegative("x")).collect()] == [0.0, 0.0, 0.0, 2.0]
    assert [r[0] for r in df.select(invalid_to_null("x")).collect()] == [None, None, None, 2.0]
    assert [r[0] for r in df.select(flag_positive("x")).collect()] == [0, 0, 0, 1]


def test_next_week_values(spark):
    df = spark.createDataFrame([(51,), (52,), (53,), (1,)], "w int")
    assert [r[0] for r in df.select(next_week(F.col("w"))).collect()] == [52, 1, 2, 2]


def test_cyclic_week_53_encodes_like_week_1(spark):
    df = spark.createDataFrame([(53,), (1,)], "w int")
    s, c = cyclic("w", 52)
    rows = df.select(s, c).collect()
    assert math.isclose(rows[0][0], rows[1][0], abs_tol=1e-12)
    assert math.isclose(rows[0][1], rows[1][1], abs_tol=1e-12)


def test_keyed_uniform_is_stable_and_in_range(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("k"))
    a = df.select("k", keyed_uniform(7, "x", "k").alias("u"))
    b = df.repartition(7).select("k", keyed_uniform(7, "x", "k").alias("u"))
    assert a.exceptAll(b).count() == 0
    stats = a.agg(F.min("u"), F.max("u"), F.avg("u")).first()
    assert 0.0 <= stats[0] and stats[1] < 1.0 and abs(stats[2] - 0.5) < 0.05
