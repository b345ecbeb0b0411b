"""Detection jobs compared with their reference SQL run in DuckDB."""

import pytest

from pyrocast.plans import detection_jobs as J
from pyrocast.plans import model_jobs as M
from pyrocast.plans import detection_sql as S
from tests.oracle import diff, duck_connection

CHECKED = [
    "count_by_biome", "count_by_month", "count_by_state", "municipality_centroids", "clean_detections",
    "weekly_rollup", "daily_rollup", "municipality_profile", "place_profile", "chronological_profile",
    "describe_numeric", "daily_correlation_matrix", "fire_risk_quantile", "deduplicate_detections",
    "detection_quality_report", "impute_dry_days_fire_risk", "sorted_domains", "distinct_satellites",
    "table_shape", "column_profile", "namesake_report", "ingestion_report", "seasonal_intensity",
    "biome_encoder", "regression_feature_table",
    "target_distribution", "risk_thresholds", "observed_weekly_tiers",
]


@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference_sql_on_small_tables(spark, small, name):
    problems = diff(getattr(J, name)(spark, small), duck_connection(small), getattr(S, name.upper()))
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference_sql_on_odd_tables(spark, odd, name):
    problems = diff(getattr(J, name)(spark, odd), duck_connection(odd), getattr(S, name.upper()))
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", ["map_scoring_inputs", "scenario_validation", "synthesize_negatives",
                                  "classification_feature_table", "stratified_split", "class_balance"])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_model_inputs_match_reference_sql(spark, data_root, name, which):
    folder = f"{data_root}/{which}"
    problems = diff(getattr(M, name)(spark, folder), duck_connection(folder), getattr(S, name.upper()))
    assert not problems, "\n".join(problems)
