"""Streams over files landed in a temporary folder equal the batch results."""

import os

from pyspark.sql import functions as F

from pyrocast.operators.cleaning import deduplicate_detections
from pyrocast.operators.rollups import (count_by_biome, count_by_month, count_by_state,
                                        municipality_centroids, weekly_rollup)
from pyrocast.plans.weekly_upsert import WeeklyFactStore
from pyrocast.sources.tables import read_detections, table_fingerprint
from pyrocast.streaming import detections as SD


def _land(spark, detections, folder, parts):
    """Write detections as ``parts`` Parquet files in ingestion order."""
    os.makedirs(folder)
    bounds = detections.select(F.percentile_approx(F.unix_timestamp("ingested_at"),
                                                   [i / parts for i in range(1, parts)])).first()[0]
    ts = F.unix_timestamp("ingested_at")
    lo = None
    for i, hi in enumerate(list(bounds) + [None]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (ts > lo)
        if hi is not None:
            cond = cond & (ts <= hi)
        staging = f"{folder}-staging-{i}"
        detections.where(cond).coalesce(1).write.parquet(staging)
        for name in os.listdir(staging):
            if name.endswith(".parquet"):
                target = os.path.join(folder, f"{i:04d}.parquet")
                os.link(os.path.join(staging, name), target)
                os.utime(target, (1_000_000_000 + i, 1_000_000_000 + i))
        lo = hi


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_dedup_and_weekly_facts_equal_batch(spark, small, workdir):
    d = read_detections(spark, small)
    landing = f"{workdir}/landing"
    _land(spark, d, landing, 4)
    dedup = SD.run_stream_dedup(spark, landing, f"{workdir}/dedup", f"{workdir}/ck1", 1)
    assert _same(dedup, deduplicate_detections(d))
    weekly = SD.run_weekly_facts(spark, landing, f"{workdir}/weekly", f"{workdir}/ck2", 2)
    expected = weekly_rollup(d)
    assert weekly.count() == expected.count()
    joined = weekly.alias("s").join(expected.alias("b"), ["week", "municipality", "state", "year", "month", "biome"])
    assert joined.where(F.abs(F.col("s.frp_mean") - F.col("b.frp_mean")) > 1e-9).count() == 0
    assert joined.count() == expected.count()


def test_weekly_facts_are_kept_in_the_table_alone(spark, small, workdir):
    d = read_detections(spark, small)
    _land(spark, d, f"{workdir}/landing", 3)
    weekly = SD.run_weekly_facts(spark, f"{workdir}/landing", f"{workdir}/weekly", f"{workdir}/ck", 1)
    assert not os.path.exists(f"{workdir}/ck/state")
    keys = ["week", "municipality", "state", "year", "month", "biome"]
    expected = weekly_rollup(d)
    joined = weekly.alias("s").join(expected.alias("b"), keys)
    assert weekly.count() == expected.count() == joined.count()
    for c in ("frp_mean", "frp_max", "precipitation_total", "dry_days_max", "latitude", "longitude"):
        equal = F.col(f"s.{c}").eqNullSafe(F.col(f"b.{c}")) | (F.abs(F.col(f"s.{c}") - F.col(f"b.{c}")) < 1e-6)
        assert joined.where(~F.coalesce(equal, F.lit(False))).count() == 0, c


def test_only_digests_of_stored_ids_are_shuffled(spark, workdir):
    stored_ids, batch = spark.range(0, 50), spark.range(45, 60)
    seen, new = (df.select(F.concat(F.lit("id-"), F.col("id")).alias("detection_id")) for df in (stored_ids, batch))
    tables = SD._seen_before(new, seen)
    assert tables[0].columns == ["digest"]
    assert sorted(r[0] for r in tables[-1].collect()) == [f"id-{i}" for i in range(45, 50)]


def test_running_totals_feed_counts(spark, small, workdir):
    d = read_detections(spark, small)
    landing = f"{workdir}/landing"
    _land(spark, d, landing, 3)
    totals = SD.run_running_totals(spark, landing, f"{workdir}/totals", f"{workdir}/ck", 1)
    assert totals.agg(F.sum("detections")).first()[0] == d.count()
    assert _same(SD.totals_by(totals, "biome"), count_by_biome(d).select("biome", "detections"))
    published = spark.read.parquet(f"{workdir}/totals/count_by_biome")
    assert _same(published, count_by_biome(d).select("biome", "detections"))
    assert _same(spark.read.parquet(f"{workdir}/totals/count_by_state"),
                 count_by_state(d).select("state", "detections"))
    assert _same(spark.read.parquet(f"{workdir}/totals/count_by_month"), count_by_month(d))
    centroids = spark.read.parquet(f"{workdir}/totals/centroids")
    expected = municipality_centroids(d)
    joined = centroids.alias("s").join(expected.alias("b"), ["municipality", "state", "biome"])
    assert joined.count() == expected.count() == centroids.count()
    assert joined.where(F.abs(F.col("s.latitude") - F.col("b.latitude")) > 1e-9).count() == 0


def test_stream_restart_neither_loses_nor_repeats(spark, small, workdir):
    d = read_detections(spark, small)
    landing = f"{workdir}/landing"
    _land(spark, d, landing, 4)
    for name in sorted(os.listdir(landing))[2:]:
        os.rename(os.path.join(landing, name), os.path.join(workdir, name))
    SD.run_running_totals(spark, landing, f"{workdir}/totals", f"{workdir}/ck", 1)
    for name in sorted(n for n in os.listdir(workdir) if n.endswith(".parquet")):
        os.rename(os.path.join(workdir, name), os.path.join(landing, name))
    totals = SD.run_running_totals(spark, landing, f"{workdir}/totals", f"{workdir}/ck", 1)
    assert totals.agg(F.sum("detections")).first()[0] == d.count()


def test_weekly_store_is_idempotent_and_equals_batch(spark, small, workdir):
    d = read_detections(spark, small)
    store = WeeklyFactStore(spark, f"{workdir}/store")
    days = [r[0] for r in d.select(F.to_date("ingested_at")).distinct().orderBy(1).collect()]
    first = d.where(F.to_date("ingested_at") <= days[len(days) // 2])
    assert store.apply(first) > 0
    assert store.apply(first) == 0
    assert store.apply(d) > 0
    facts = store.facts()
    expected = weekly_rollup(d)
    joined = facts.alias("s").join(expected.alias("b"), ["week", "municipality", "state", "year", "month", "biome"])
    assert facts.count() == expected.count() == joined.count()
    assert joined.where(F.abs(F.col("s.frp_mean") - F.col("b.frp_mean")) > 1e-9).count() == 0


def test_rows_of_one_load_time_in_two_calls_are_both_stored(spark, small, workdir):
    store, detections = WeeklyFactStore(spark, f"{workdir}/store"), read_detections(spark, small)
    a, b = detections.dropna(subset=["state", "biome"]).where("pass_time LIKE '2024%'").dropDuplicates(["detection_id"]).orderBy("detection_id").limit(2).collect()
    loaded = a.ingested_at
    rows = [spark.createDataFrame([r], detections.schema).withColumn("ingested_at", F.lit(loaded)) for r in (a, b)]
    assert [store.apply(r) for r in (rows[0], rows[1], rows[1], rows[0].union(rows[1]))] == [1, 1, 0, 0]
    assert _merged_rows(store) == 2


def _merged_rows(store):
    return store.table.read().agg(F.sum("rows")).first()[0]


def test_rows_loaded_later_on_a_merged_date_are_added(spark, small, workdir):
    store = WeeklyFactStore(spark, f"{workdir}/store")
    detections = read_detections(spark, small)
    day = F.to_date("ingested_at")
    busiest = detections.groupBy(day.alias("day")).count().orderBy(F.desc("count"), "day").first()["day"]
    full = detections.where(day == busiest)
    middle = full.agg(F.percentile_approx("ingested_at", 0.5)).first()[0]
    store.apply(full.where(F.col("ingested_at") <= middle))
    half = _merged_rows(store)
    store.apply(full)
    everything = WeeklyFactStore(spark, f"{workdir}/other")
    everything.apply(full)
    assert half < _merged_rows(store) == _merged_rows(everything)
    assert store.apply(full) == 0


def test_fingerprint_follows_the_files(spark, workdir):
    spark.range(3).write.parquet(f"{workdir}/t")
    before = table_fingerprint(spark.read.parquet(f"{workdir}/t"))
    assert before == table_fingerprint(spark.read.parquet(f"{workdir}/t"))
    spark.range(4).write.mode("overwrite").parquet(f"{workdir}/t")
    assert before != table_fingerprint(spark.read.parquet(f"{workdir}/t"))
