"""Reports for fire coordinators and for those who watch the data's quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pyrocast.functions.calendar import parse_pass_time
from pyrocast.functions.measures import clamp_nonnegative, is_present
from pyrocast.operators.cleaning import deduplicate_detections, with_calendar

FIRST_WEEK, LAST_WEEK = "2023-01-02", "2025-12-22"
CONTENT = ["municipality", "target_date", "biome", "precipitation", "dry_days"]
# White space around a name, of any Unicode kind.
OUTER_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"

DRIFT_FEATURES = ["precipitation_total", "dry_days_max", "latitude", "longitude", "label"]


def in_utc(column: str) -> Column:
    """An instant as date and time in UTC."""
    return F.convert_timezone(None, F.lit("UTC"), F.col(column).cast("timestamp_ntz"))


def weekly_detection_counts(detections: DataFrame, late_hours: int = 48) -> DataFrame:
    """Detections per export file, place and ISO week, with those loaded ``late_hours`` or more after the pass.

    A week belongs to the ISO year of its Thursday, so it stays whole across New Year."""
    rows = with_calendar(detections).dropna(subset=["municipality", "state", "observed_at"])
    late = in_utc("ingested_at") >= F.col("observed_at") + F.expr(f"INTERVAL {late_hours} HOURS")
    iso_year = F.extract(F.lit("YEAROFWEEK"), F.col("observed_at")).cast("int")
    counts = rows.groupBy("source_file", "municipality", "state", iso_year.alias("iso_year"), "week").agg(
        F.count(F.lit(1)).alias("detections"), F.count_if(late).alias("late"))
    return counts.withColumn("late_share", F.col("late") / F.col("detections"))


def fire_season_months(detections: DataFrame) -> DataFrame:
    """Months ranked by detections for the country, each state and each biome, in one pass."""
    rows = detections.select("state", "biome", F.month(parse_pass_time("pass_time")).alias("month")).where("month IS NOT NULL")
    groups = rows.groupBy("state", "biome", "month").agg(F.count(F.lit(1)).alias("n"))
    scope = F.explode(F.array(*[F.struct(F.lit(kind).alias("scope"), name.alias("name")) for kind, name in (
        ("country", F.lit(None).cast("string")), ("state", F.col("state")), ("biome", F.col("biome")))]))
    counts = (groups.select(scope.alias("s"), "month", "n").where("s.scope = 'country' OR s.name IS NOT NULL")
              .groupBy("s.scope", "s.name", "month").agg(F.sum("n").alias("detections")))
    of_scope = Window.partitionBy("scope", "name")  # twelve rows at most
    return counts.withColumns({"share": F.col("detections") / F.sum("detections").over(of_scope),
                               "position": F.row_number().over(of_scope.orderBy(F.desc("detections"), "month"))})


def weekly_fire_bulletin(detections: DataFrame, first: str = FIRST_WEEK, last: str = LAST_WEEK) -> DataFrame:
    """Each state's detections in every week beside the week before and the usual count of that week in earlier years.

    ``first`` and ``last`` are Mondays. A null state is the whole country."""
    date = parse_pass_time("pass_time").cast("date")
    rows = detections.select("state", F.date_sub(date, F.weekday(date)).alias("monday")).dropna().where(
        F.col("monday").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    counts = rows.groupBy("state", "monday").agg(F.count(F.lit(1)).alias("n"))
    country = counts.groupBy("monday").agg(F.sum("n").alias("n")).withColumn("state", F.lit(None).cast("string"))
    counts = counts.unionByName(country).withColumn("country", F.col("state").isNull())
    mondays = F.explode(F.expr(f"sequence(DATE'{first}', DATE'{last}', INTERVAL 7 DAYS)"))
    grid = detections.sparkSession.range(1).select(F.lit(True).alias("country"), F.lit(None).cast("string").alias("state")).unionByName(
        counts.where("NOT country").select("country", "state").distinct()).withColumn("monday", mondays)
    same = grid.alias("g").join(counts.alias("c"), F.expr("g.monday = c.monday AND g.state <=> c.state"), "left")
    weeks = same.select("g.state", "g.monday", F.coalesce("c.n", F.lit(0)).alias("detections"), F.weekofyear("g.monday").alias("week"),
                        F.extract(F.lit("YEAROFWEEK"), F.col("g.monday")).cast("int").alias("iso_year"))
    earlier = Window.partitionBy("state", "week").orderBy("iso_year").rowsBetween(Window.unboundedPreceding, -1)
    return weeks.withColumns({
        "previous_week": F.lag("detections").over(Window.partitionBy("state").orderBy("monday")), "usual": F.avg("detections").over(earlier),
    }).select("iso_year", "week", "state", "detections", "previous_week", "usual", (F.col("detections") - F.col("usual")).alias("excess"))


def scenario_request_repeats(requests: DataFrame, minutes: int = 10) -> DataFrame:
    """Which requests repeat one of the same content that came at most ``minutes`` before, and the first of each chain.

    Requests are first ordered within days, so that one content asked very
    often is shared out; only the first request of a day needs to know how the
    day before ended."""
    gap = minutes * 60 * 1_000_000
    span = max(gap, 86_400_000_000)
    at = F.unix_micros("submitted_at")
    key = F.struct(*[F.when(F.isnan(c), "NaN").otherwise(F.col(c).cast("string")).alias(c) if c == "precipitation" else F.col(c) for c in CONTENT])
    rows = requests.select("request_id", key.alias("content"), at.alias("at"), F.floor(at / span).alias("day"))
    in_day = Window.partitionBy("content", "day").orderBy("at", "request_id")
    chained = rows.withColumn("gap", F.col("at") - F.lag("at").over(in_day)).withColumn(
        "start", F.last(F.when(F.col("gap") > gap, F.col("request_id")), True).over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
    days = chained.groupBy("content", "day").agg(F.min(F.struct("at", "request_id")).alias("first"), F.max(F.struct("at", "request_id", "start")).alias("last"))
    by_day = Window.partitionBy("content").orderBy("day")  # a row a day
    joined = F.coalesce(F.col("first.at") - F.lag("last.at").over(by_day) <= gap, F.lit(False))
    days = days.withColumn("joined", joined).withColumn("opens", F.when(~F.col("joined"), F.col("first.request_id")))
    # The chain open at the end of a day: begun in it, or at its first request, or carried on from the day before.
    days = days.withColumn("open", F.coalesce("last.start", "opens")).withColumn(
        "carried", F.when(F.col("joined"), F.last("open", True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))).otherwise(F.col("opens")))
    c, d = chained.alias("c"), days.alias("d")
    return c.join(d, F.expr("c.content <=> d.content AND c.day = d.day")).select(
        "c.request_id", F.when(F.col("c.gap").isNull(), F.col("d.joined")).otherwise(F.col("c.gap") <= gap).alias("repeated"),
        F.coalesce("c.start", "d.carried").alias("first_request_id"))


def place_name_reconciliation(detections: DataFrame, requests: DataFrame) -> DataFrame:
    """Every spelling of a municipality name with the standard one: the most frequent in the detections of those that
    differ only in case and outer white space."""
    names = detections.select("municipality", F.lit(1).alias("d"), F.lit(0).alias("r")).unionByName(
        requests.select("municipality", F.lit(0).alias("d"), F.lit(1).alias("r")))
    counts = names.where("municipality IS NOT NULL").groupBy("municipality").agg(F.sum("d").alias("detections"), F.sum("r").alias("requests"))
    counts = counts.withColumn("plain", F.lower(F.regexp_replace("municipality", OUTER_SPACE, "")))
    best = F.min(F.when(F.col("detections") > 0, F.struct((-F.col("detections")).alias("order"), "municipality")))
    standards = counts.groupBy("plain").agg(best["municipality"].alias("standard"))
    return counts.join(standards, "plain").select("municipality", "standard", "detections", "requests")


def request_fire_context(requests: DataFrame, detections: DataFrame, days: int = 7) -> DataFrame:
    """The fires of the last ``days`` at each request's place, as far as they were known when it was asked.

    A detection is known once it has been loaded. It meets only the requests of
    the days on which it is known and recent; older fires count by day, for the
    time of the last one.
    """
    recent_for = F.expr(f"INTERVAL {days} DAYS")
    asked = requests.select("request_id", "municipality", in_utc("submitted_at").alias("asked")).withColumn("day", F.to_date("asked"))
    fires = deduplicate_detections(detections).select(
        "municipality", "satellite", clamp_nonnegative("frp").alias("frp"), parse_pass_time("pass_time").alias("passed"),
        in_utc("ingested_at").alias("loaded")).dropna(subset=["municipality", "passed"]).withColumn("known", F.greatest("loaded", "passed"))
    known_on = F.to_date("known")
    shown = fires.withColumn("day", F.explode(F.sequence(known_on, F.greatest(known_on, F.to_date(F.col("passed") + recent_for)))))
    recent = F.col("passed") > F.col("asked") - recent_for
    near = asked.join(shown, ["municipality", "day"]).where("known <= asked").groupBy("request_id").agg(
        F.count_if(recent).alias("detections"), F.size(F.collect_set(F.when(recent, F.col("satellite")))).cast("long").alias("satellites"),
        F.max(F.when(recent, F.col("frp"))).alias("frp_max"), F.max("passed").alias("last_near"))

    by_day = fires.select("municipality", known_on.alias("day"), "passed").unionByName(
        asked.select("municipality", "day", F.lit(None).cast("timestamp_ntz").alias("passed")))
    before = Window.partitionBy("municipality").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # a row a day
    earlier = by_day.groupBy("municipality", "day").agg(F.max("passed").alias("passed")).select(
        "municipality", "day", F.max("passed").over(before).alias("last_before"))
    return asked.join(earlier, ["municipality", "day"], "left").join(near, "request_id", "left").select(
        "request_id", F.coalesce("detections", F.lit(0)).alias("detections"), F.coalesce("satellites", F.lit(0)).cast("long").alias("satellites"),
        "frp_max", F.when(F.col("municipality").isNotNull(), F.greatest("last_near", "last_before")).alias("last_fire"))


def feature_drift_report(features: DataFrame) -> DataFrame:
    """How far each month's test rows of the regressor's table lie from the train rows of the same month.

    For numbers, ``distance`` is the largest difference between the two
    cumulative shares; for the biome, half the sum of the differences between
    its labels' shares. It is null where either side has no value.
    """
    number = F.array(*[F.struct(F.lit(c).alias("feature"), F.when(is_present(c), F.round(c, 6)).alias("value"),
                                F.lit(None).cast("string").alias("name")) for c in DRIFT_FEATURES],
                     F.struct(F.lit("biome").alias("feature"), F.lit(None).cast("double").alias("value"), F.col("biome").alias("name")))
    counts = (features.select("month", "split", F.explode(number).alias("f")).where("f.value IS NOT NULL OR f.name IS NOT NULL")
              .groupBy("month", "f.feature", "f.value", "f.name")
              .agg(F.count_if(F.col("split") == "train").alias("train"), F.count_if(F.col("split") == "test").alias("test")))
    whole = Window.partitionBy("month", "feature")
    shares = counts.withColumns({f"{side}_rows": F.sum(side).over(whole) for side in ("train", "test")})
    through = whole.orderBy("value", "name").rowsBetween(Window.unboundedPreceding, 0)
    apart = F.abs(F.try_divide(F.sum("train").over(through), F.col("train_rows")) - F.try_divide(F.sum("test").over(through), F.col("test_rows")))
    unlike = F.abs(F.try_divide("train", "train_rows") - F.try_divide("test", "test_rows"))
    found = shares.withColumns({"apart": apart, "unlike": unlike}).groupBy("month", "feature").agg(
        F.max("train_rows").alias("train_rows"), F.max("test_rows").alias("test_rows"),
        F.when(F.col("feature") == "biome", F.sum("unlike") / 2).otherwise(F.max("apart")).alias("distance"))
    months = features.sparkSession.range(1, 13).select(
        F.col("id").cast("int").alias("month"), F.explode(F.array(*map(F.lit, [*DRIFT_FEATURES, "biome"]))).alias("feature"))
    return months.join(found, ["month", "feature"], "left").select(
        "month", "feature", F.coalesce("train_rows", F.lit(0)).alias("train_rows"), F.coalesce("test_rows", F.lit(0)).alias("test_rows"), "distance")
