import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pyrocast.functions.keyed_random import keyed_draw
from pyrocast.operators import neighbours
from pyrocast.operators.neighbours import nearest_vectors
from pyrocast.operators.sampling import exact_sample, flag_smallest, stratified_split, synthesize_negatives
from pyrocast.operators.smote import smote
from pyrocast.sources.tables import read_detections


def test_exact_sample_size_repeats_and_partition_invariance(spark, odd):
    d = read_detections(spark, odd)
    n = d.count()
    s1 = exact_sample(d, 0.1, 42)
    s2 = exact_sample(d.repartition(7).orderBy(F.rand(1)), 0.1, 42)
    assert s1.count() == round(0.1 * n)
    assert s1.exceptAll(s2).count() == 0 and s2.exceptAll(s1).count() == 0
    assert s1.exceptAll(d).count() == 0
    assert exact_sample(d, 0.1, 43).exceptAll(s1).count() > 0


def test_exact_sample_of_identical_rows(spark):
    df = spark.createDataFrame([(1, "x")] * 1000 + [(2, "y")] * 10, "a int, b string")
    s = exact_sample(df, 0.25, 1)
    assert s.count() == 252


def test_flag_smallest_matches_sorting(spark):
    df = spark.range(5000).withColumn("g", F.col("id") % 3).withColumn("d", keyed_draw(1, "t", "id"))
    k = spark.createDataFrame([(0, 10), (1, 1000), (2, 0)], "g long, k long")
    got = {r.id for r in flag_smallest(df, "d", ["id"], k, ["g"]).where("selected").collect()}
    rows = df.collect()
    expected = set()
    for g, kk in ((0, 10), (1, 1000), (2, 0)):
        expected |= {r.id for r in sorted((r for r in rows if r.g == g), key=lambda r: (r.d, r.id))[:kk]}
    assert got == expected


def _examples(spark, n_pos, n_neg):
    rows = []
    for i in range(n_pos + n_neg):
        label = 1 if i < n_pos else 0
        rows.append(("M", "S", 2000 + i, 1 + i % 12, 1 + i % 28, 1 + i % 52, float(i % 37), float(i % 11),
                     i % 5, math.sin(i), math.cos(i), label))
    return spark.createDataFrame(rows, "municipality string, state string, year int, month int, day int, "
                                       "week int, precipitation_total double, dry_days_max double, "
                                       "biome_code int, week_sin double, week_cos double, had_fire int")


def test_stratified_split_sizes(spark):
    ex = _examples(spark, 103, 57)
    split = stratified_split(ex)
    counts = {(r.had_fire, r.split): r["count"] for r in split.groupBy("had_fire", "split").count().collect()}
    assert counts[(1, "test")] == math.ceil(0.2 * 103) and counts[(0, "test")] == math.ceil(0.2 * 57)
    assert counts[(1, "train")] + counts[(1, "test")] == 103


def test_negatives_twin_every_positive(spark):
    pos = spark.createDataFrame(
        [(1, f"M{i}", "S", 2024, 1, i % 28 + 1, 3, 0.1 * (i % 10), 1.0, 2.0, "B", 1) for i in range(200)],
        "week int, municipality string, state string, year int, month int, day int, detections long, "
        "fire_risk_mean double, precipitation_total double, dry_days_max double, biome string, had_fire int")
    out = synthesize_negatives(pos, 42)
    twins = out.where("had_fire = 0")
    assert out.count() == 400 and twins.count() == 200
    r = twins.agg(F.max("fire_risk_mean"), F.min("precipitation_total"), F.max("precipitation_total"),
                  F.collect_set("dry_days_max")).first()
    # q is the 0.2-quantile of the positives' fire risk: position 39.8 of 20 copies each of
    # 0.0, 0.1, ..., 0.9 lies between 0.1 and 0.2, so q = 0.18.
    assert 0.0 <= r[0] < 0.18 and r[1] >= 20 and r[2] < 100 and set(r[3]) == {0.0, 1.0, 2.0}


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(0)
    pts = np.vstack([rng.normal(0, 1, (150, 3)), rng.normal(5, 0.1, (60, 3))])
    mult = rng.integers(1, 4, len(pts))
    vectors = spark.createDataFrame([(str(i), *map(float, p), int(m)) for i, (p, m) in enumerate(zip(pts, mult))],
                                    "_vid string, a double, b double, c double, _m long")
    queries = vectors.withColumn("_need", F.lit(5)).drop("_m")
    got = {}
    for r in nearest_vectors(vectors, queries, ["a", "b", "c"]).collect():
        got.setdefault(r._vid, []).append((r._before, r._nbr))
    for i, p in enumerate(pts):
        d = np.sqrt(((pts - p) ** 2).sum(axis=1))
        order = sorted((j for j in range(len(pts)) if j != i), key=lambda j: (d[j], str(j)))
        expected, before = [], 0
        for j in order:
            if before >= 5:
                break
            expected.append((before, str(j)))
            before += int(mult[j])
        assert sorted(got[str(i)]) == expected


def test_smote_balances_and_stays_on_segments(spark):
    ex = _examples(spark, 90, 30)
    feats = ["month", "precipitation_total", "dry_days_max", "biome_code", "week_sin", "week_cos"]
    out = smote(ex, "had_fire", feats, 5, 42, ["year"])
    counts = {r.had_fire: r["count"] for r in out.groupBy("had_fire").count().collect()}
    assert counts == {1: 90, 0: 90}
    synth = out.where("synthetic").toPandas()
    base = ex.where("had_fire = 0").select(*feats).toPandas().to_numpy(dtype=float)
    assert len(synth) == 60
    for row in synth[feats].to_numpy(dtype=float):
        ok = False
        for x in base:
            for y in base:
                seg = y - x
                denom = float(seg @ seg)
                u = 0.0 if denom == 0 else float((row - x) @ seg) / denom
                if -1e-9 <= u < 1 + 1e-9 and np.allclose(x + u * seg, row, atol=1e-7):
                    ok = True
                    break
            if ok:
                break
        assert ok


def test_smote_returns_input_when_balanced(spark):
    ex = _examples(spark, 40, 40)
    feats = ["month", "precipitation_total", "dry_days_max", "biome_code", "week_sin", "week_cos"]
    out = smote(ex, "had_fire", feats, 5, 42, ["year"])
    assert out.count() == 80 and out.where("synthetic").count() == 0


def test_smote_with_many_identical_minority_rows(spark):
    feats = ["month", "precipitation_total", "dry_days_max", "biome_code", "week_sin", "week_cos"]
    same = [(f"M{i}", 1.0, 2.0, 3.0, 1, 0.5, 0.5, 0) for i in range(30)]
    other = [(f"N{i}", float(i % 12), float(i), 1.0, 2, 0.1, 0.9, 0) for i in range(10)]
    pos = [(f"P{i}", float(i % 12), float(i), 5.0, 3, 0.2, 0.8, 1) for i in range(100)]
    df = spark.createDataFrame(same + other + pos, "municipality string, month double, precipitation_total double, "
                               "dry_days_max double, biome_code int, week_sin double, week_cos double, had_fire int")
    out = smote(df, "had_fire", feats, 5, 7, ["municipality"])
    counts = {r.had_fire: r["count"] for r in out.groupBy("had_fire").count().collect()}
    assert counts == {0: 100, 1: 100}
    base = np.array([r[1:7] for r in same + other], dtype=float)
    for row in out.where("synthetic").select(*feats).collect():
        v = np.array(row, dtype=float)
        assert any(np.allclose(v, x) or
                   any(np.allclose(x + ((v - x) @ (y - x)) / max((y - x) @ (y - x), 1e-300) * (y - x), v, atol=1e-7)
                       for y in base) for x in base)


@pytest.mark.parametrize("cell", [2048, 6])
def test_neighbours_with_an_outlier_and_ties_equal_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(neighbours, "CELL_VECTORS", cell)
    monkeypatch.setattr(neighbours, "SAMPLED_IN_CELL", 4)
    rng = random.Random(3)
    points = {(rng.randint(0, 12) / 4, rng.randint(0, 12) / 4, rng.random() if i % 3 else 0.5) for i in range(300)} | {(1e12, 0.0, 0.0)}
    rows = [(f"v{i:03}", rng.choice([1, 1, 3]), *p) for i, p in enumerate(sorted(points))]
    frame = spark.createDataFrame(rows, "_vid string, _m long, a double, b double, c double")
    found = {}
    for r in nearest_vectors(frame, frame.withColumn("_need", F.lit(5)), ["a", "b", "c"]).collect():
        found.setdefault(r._vid, []).append((r._before, r._nbr, r._through))
    for vid, _, *p in rows:
        near = sorted((math.sqrt(sum((x - y) ** 2 for x, y in zip(p, q))), other, m) for other, m, *q in rows if other != vid)
        expected, seen = [], 0
        for _, other, m in near:
            if seen < 5:
                expected.append((seen, other, seen + m))
            seen += m
        assert sorted(found[vid]) == expected
