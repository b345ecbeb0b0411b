"""Report jobs compared with their reference SQL, and cases the tables lack."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from pyrocast.operators import areas, reports
from pyrocast.sources.tables import read_detections
from tests.oracle import diff


def test_chains_of_repeats_run_across_midnight(spark):
    start = dt.datetime(2025, 3, 1, 23, 30)
    minutes = {1: 0, 2: 10, 3: 20, 4: 30, 5: 40, 6: 51, 7: 1500, 8: 2930, 9: 2940}
    rows = [(i, start + dt.timedelta(minutes=m), None, None, None, float("nan"), 1) for i, m in minutes.items()]
    schema = "request_id long, submitted_at timestamp, municipality string, target_date date, biome string, precipitation double, dry_days int"
    found = reports.scenario_request_repeats(spark.createDataFrame(rows, schema)).collect()
    assert {r.request_id: (r.repeated, r.first_request_id) for r in found} == {
        1: (False, 1), 2: (True, 1), 3: (True, 1), 4: (True, 1), 5: (True, 1), 6: (False, 6), 7: (False, 7), 8: (False, 8), 9: (True, 8)}


def test_names_differ_by_case_and_any_outer_space(spark):
    names = ["São João", "São João", "SÃO JOÃO ", "　são joão ", "Sao Joao", "São  João"]
    frame = spark.createDataFrame([(n,) for n in names], "municipality string")
    asked = spark.createDataFrame([("são joão",), ("nowhere",), (None,)], "municipality string")
    found = {r.municipality: r.standard for r in reports.place_name_reconciliation(frame, asked).collect()}
    assert found == {**{n: "São João" for n in names[:4]}, "são joão": "São João", "nowhere": None, "Sao Joao": "Sao Joao", "São  João": "São  João"}


def _km(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    return 6371 * math.acos(min(1.0, math.sin(p) * math.sin(r) + math.cos(p) * math.cos(r) * math.cos(q - s)))


def test_brigade_bases_equal_a_plain_search(spark, odd):
    places = defaultdict(list)
    for r in areas.on_the_map(read_detections(spark, odd)).collect():
        if r.municipality is not None and r.state is not None:
            places[r.state, r.municipality].append((r.latitude, r.longitude))
    expected = []
    for state in {s for s, _ in places}:
        at = {m: tuple(sum(x) / len(x) for x in zip(*found)) for (s, m), found in places.items() if s == state}
        fires = {m: len(places[state, m]) for m in at}
        left = set(at)
        for position in range(1, 6):
            reached = {m: [o for o in left if o == m or _km(at[m], at[o]) <= 150] for m in at}
            best = min(at, key=lambda m: (-sum(fires[o] for o in reached[m]), m.encode()))
            if not left:
                break
            left -= set(reached[best])
            expected.append((state, position, best, len(reached[best]), sum(fires[o] for o in reached[best]),
                             pytest.approx(1 - sum(fires[o] for o in left) / sum(fires.values()))))
    found = areas.brigade_base_plan(read_detections(spark, odd)).collect()
    assert sorted((r.state, r.position, r.municipality, r.places, r.detections, r.covered_share) for r in found) == sorted(expected, key=lambda r: r[:2])
