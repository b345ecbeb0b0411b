"""Streamed alerts do not depend on how the stream is cut or restarted."""

import os

import pytest

from pyrocast.operators.stats import risk_thresholds, threshold_values
from pyrocast.plans.detection_jobs import stored_weekly
from pyrocast.sources.tables import read_detections
from pyrocast.streaming.alerts import run_fire_alerts
from pyrocast.streaming.reference_sql import STREAMING_FIRE_ALERTS
from tests.oracle import diff, duck_connection
from tests.test_streaming import _land


@pytest.mark.parametrize("files, stops", [(1, [5]), (2, [5]), (1, [2, 5])])
def test_alerts_equal_running_means_for_any_batches_and_restarts(spark, small, workdir, files, stops):
    high = threshold_values(risk_thresholds(stored_weekly(spark, small)))[1]
    _land(spark, read_detections(spark, small), f"{workdir}/all", 5)
    landed = 0
    for stop in stops:
        os.makedirs(f"{workdir}/landing", exist_ok=True)
        for name in sorted(os.listdir(f"{workdir}/all"))[landed:stop]:
            os.link(f"{workdir}/all/{name}", f"{workdir}/landing/{name}")
        landed = stop
        alerts = run_fire_alerts(spark, f"{workdir}/landing", f"{workdir}/alerts", f"{workdir}/checkpoint", high, 2025, files)
    assert alerts.count() > 10
    problems = diff(alerts, duck_connection(small), STREAMING_FIRE_ALERTS)
    assert not problems, "\n".join(problems)
