import random

import numpy as np
import pytest

from pyrocast.operators.quantiles import approx_quantiles, exact_quantiles

PROBS = [0.0, 0.2, 0.25, 0.33, 0.5, 0.66, 0.75, 1.0]


def _numpy_quantile(values, p):
    clean = sorted(v for v in values if v is not None and v == v)
    return float(np.quantile(np.array(clean), p, method="linear")) if clean else None


@pytest.mark.parametrize("accuracy", [40, 200, 10_000])
def test_exact_quantiles_match_numpy_per_group(spark, accuracy):
    rng = random.Random(3)
    rows = []
    for g in range(4):
        for _ in range(300 + 200 * g):
            roll = rng.random()
            v = None if roll < 0.05 else float("nan") if roll < 0.08 else rng.lognormvariate(2, 1.5)
            rows.append((f"g{g}", v))
        rows += [(f"g{g}", 7.0)] * 50
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r.g, round(r.p, 6)): r.quantile for r in exact_quantiles(df, "v", PROBS, ["g"], accuracy).collect()}
    for g in range(4):
        values = [v for k, v in rows if k == f"g{g}"]
        for p in PROBS:
            assert got[(f"g{g}", round(p, 6))] == pytest.approx(_numpy_quantile(values, p), rel=1e-12)


def test_exact_quantiles_single_value_and_empty_group(spark):
    df = spark.createDataFrame([("a", 5.0), ("b", None), (None, 2.0), (None, 3.0)], "g string, v double")
    got = {(r.g, r.p): r.quantile for r in exact_quantiles(df, "v", [0.5], ["g"]).collect()}
    assert got == {("a", 0.5): 5.0, (None, 0.5): 2.5}


def test_exact_quantiles_of_empty_input(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert exact_quantiles(df, "v", [0.5]).count() == 0


def test_approx_quantiles_within_rank_tolerance(spark):
    rng = random.Random(5)
    values = [rng.expovariate(0.1) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    ordered = sorted(values)
    for r in approx_quantiles(df, "v", [0.25, 0.5, 0.75], relative_error=0.01).collect():
        rank = ordered.index(r.quantile)
        assert abs(rank - r.p * len(values)) <= 0.01 * len(values) + 1
