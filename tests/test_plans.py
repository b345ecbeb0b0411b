"""Physical plans: pruning, pushdown, partial aggregation and broadcasts."""

import io
from contextlib import redirect_stdout

from pyrocast.plans import detection_jobs as D
from pyrocast.plans import model_jobs as M


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_weekly_rollup_prunes_columns_and_pushes_filters(spark, small):
    plan = _plan(D.weekly_rollup(spark, small))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    for unused in ("detection_id", "source_file", "ingested_at", "satellite", "fire_risk"):
        assert unused not in read
    assert "IsNotNull(municipality)" in plan and "IsNotNull(biome)" in plan


def test_rollups_aggregate_partially_before_the_shuffle(spark, small):
    plan = _plan(D.count_by_state(spark, small))
    tree = plan.split("\n\n")[0]
    assert tree.count("HashAggregate") >= 2 and "Exchange" in tree
    assert tree.index("Exchange") < tree.rindex("HashAggregate")


def test_count_by_month_reads_only_the_pass_time(spark, small):
    plan = _plan(D.count_by_month(spark, small))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert read.strip() == "ReadSchema: struct<pass_time:string>"


def test_scenario_lookups_are_broadcast(spark, small):
    plan = _plan(M.scenario_validation(spark, small))
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") >= 4


def test_pass_times_are_parsed_in_one_step(spark, small):
    """Filters repeat the parsing for every calendar key, so it must not be put together from parts."""
    plan = _plan(D.weekly_rollup(spark, small))
    assert "make_timestamp" not in plan and "substring(pass_time" not in plan
