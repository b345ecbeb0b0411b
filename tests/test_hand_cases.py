"""Hand-worked cases on a few made-up detections."""

import datetime as dt

import pytest

from pyrocast.operators import cleaning, rollups, stats
from pyrocast.schema import DETECTION_SCHEMA

# Made-up detections: names, places and values are invented for the test.
ROWS = [
    ("d1", "2023-01-01 12:00:00", "A", "X", "B1", 3.0, 1.0, 10.0, -10.0, -50.0),
    ("d2", "2024-12-30 12:00:00", "A", "X", "B1", -999.0, None, 20.0, -11.0, -51.0),
    ("d3", "2024-12-31 12:00:00", "A", "X", "B1", 7.0, 2.5, -1.0, -12.0, -52.0),
    ("d4", "2025-01-01 12:00:00", "A", "X", "B1", None, -999.0, 40.0, -13.0, -53.0),
    ("d5", "2025-01-01 13:00:00", "A", "X", "B2", 5.0, 0.5, 8.0, -13.0, -53.0),
    ("d6", "2024-06-05 12:00:00", "A", "Y", "B2", 9.0, 0.0, 30.0, -20.0, -40.0),
    ("d7", "2024-06-05 12:00:00", "C", "Y", None, 1.0, 4.0, 5.0, -21.0, -41.0),
    ("d8", "not a date", "C", "Y", "B2", 2.0, 0.0, 6.0, -22.0, -42.0),
]


@pytest.fixture
def detections(spark):
    ts = dt.datetime(2025, 1, 2)
    full = [(d, p, "SAT", "BR", st, mu, bi, dd, pr, 0.5, 0, frp, la, lo, ts, "f.csv")
            for d, p, mu, st, bi, dd, pr, frp, la, lo in ROWS]
    return spark.createDataFrame(full, DETECTION_SCHEMA)


def test_weekly_rollup_splits_week_one_at_year_boundary(detections):
    got = {(r.week, r.state, r.year, r.month, r.biome): (r.frp_mean, r.frp_max, r.precipitation_total,
                                                          r.dry_days_max, r.latitude, r.longitude)
           for r in rollups.weekly_rollup(detections).where("municipality = 'A'").collect()}
    assert got == {
        (1, "X", 2024, 12, "B1"): (10.0, 20.0, 2.5, 7.0, -11.5, -51.5),
        (1, "X", 2025, 1, "B1"): (40.0, 40.0, 0.0, 0.0, -13.0, -53.0),
        (1, "X", 2025, 1, "B2"): (8.0, 8.0, 0.5, 5.0, -13.0, -53.0),
        (23, "Y", 2024, 6, "B2"): (30.0, 30.0, 0.0, 9.0, -20.0, -40.0),
        (52, "X", 2023, 1, "B1"): (10.0, 10.0, 1.0, 3.0, -10.0, -50.0),
    }


def test_counts_keep_rows_with_bad_dates(detections):
    biomes = {r.biome: r.detections for r in rollups.count_by_biome(detections).collect()}
    months = {r.month: r.detections for r in rollups.count_by_month(detections).collect()}
    states = {r.state: r.detections for r in rollups.count_by_state(detections).collect()}
    assert biomes == {"B1": 4, "B2": 3}
    assert months == {1: 3, 6: 2, 12: 2}
    assert states == {"X": 5, "Y": 3}


def test_median_imputation(detections):
    rows = {r.detection_id: r.dry_days for r in cleaning.impute_median(detections).collect()}
    assert rows["d2"] == 4.0 and rows["d4"] == 4.0 and rows["d1"] == 3.0


def test_daily_rollup_sums_raw_precipitation_and_takes_smallest_tied_mode(detections):
    daily = rollups.daily_rollup(detections).where("municipality = 'A' and state = 'X' and year = 2025").first()
    assert daily.detections == 2
    assert daily.precipitation_total == pytest.approx(-998.5)
    assert daily.dry_days_max == 5.0
    assert daily.biome == "B1"


def test_thresholds_interpolate(spark):
    weekly = spark.createDataFrame([(2023, float(v)) for v in (1, 2, 4, 10)], "year int, frp_mean double")
    t = stats.risk_thresholds(weekly).first()
    assert t.low == pytest.approx(1.99) and t.high == pytest.approx(3.96)


def test_ingestion_report(spark):
    # Made-up deliveries: two files, one id delivered twice, one late row.
    rows = [
        ("a", "2024-01-01 10:00:00", dt.datetime(2024, 1, 1, 12), "f1.csv"),
        ("b", "2024-01-01 10:00:00", dt.datetime(2024, 1, 5, 12), "f1.csv"),
        ("a", "2024-01-01 10:00:00", dt.datetime(2024, 1, 9, 12), "f2.csv"),
        ("c", "bad", dt.datetime(2024, 1, 9, 12), "f2.csv"),
    ]
    full = [(d, p, "S", "BR", "X", "A", "B1", 1.0, 1.0, 0.1, 0, 1.0, -1.0, -1.0, ts, f) for d, p, ts, f in rows]
    from pyrocast.operators.profiling import ingestion_report
    got = {r.source_file: (r.rows, r.parsed, r.late, r.max_lag_days, r.redelivered)
           for r in ingestion_report(spark.createDataFrame(full, DETECTION_SCHEMA)).collect()}
    assert got == {"f1.csv": (2, 2, 1, 4, 0), "f2.csv": (2, 1, 1, 8, 1)}


def test_counts_and_centroids_from_place_month_totals(detections):
    totals = rollups.place_month_totals(detections)
    for key, direct in (("biome", rollups.count_by_biome), ("state", rollups.count_by_state)):
        a = rollups.counts_from_totals(totals, key)
        b = direct(detections)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    months = rollups.counts_from_totals(totals, "month", ranked=False)
    assert months.exceptAll(rollups.count_by_month(detections)).count() == 0
    got = {(r.municipality, r.state, r.biome): (r.latitude, r.longitude, r.detections)
           for r in rollups.centroids_from_totals(totals).collect()}
    want = {(r.municipality, r.state, r.biome): (r.latitude, r.longitude, r.detections)
            for r in rollups.municipality_centroids(detections).collect()}
    assert got.keys() == want.keys()
    for k, (la, lo, n) in want.items():
        assert got[k][0] == pytest.approx(la) and got[k][1] == pytest.approx(lo) and got[k][2] == n
