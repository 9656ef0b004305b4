"""Each job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from fuzzframe.plans import  observations, rules, selection
from tests.conftest import assert_same_rows, data_root, duck_query


MORE = [
    (selection.cleaned_entity_export, selection.CLEANED_ENTITY_EXPORT_SQL, ["file_path", "measure"]),
    (selection.target_correlation_rank, selection.TARGET_CORRELATION_RANK_SQL, ["measure"]),
    (selection.selected_feature_export, selection.SELECTED_FEATURE_EXPORT_SQL, ["file_path", "measure"]),
    (selection.minmax_scaled_features, selection.MINMAX_SCALED_FEATURES_SQL, ["file_path", "measure"]),
    (selection.observation_feature_selection, selection.OBSERVATION_FEATURE_SELECTION_SQL, ["measure"]),
    (rules.triangular_degrees, rules.TRIANGULAR_DEGREES_SQL, ["file_path", "variable", "term"]),
    (rules.rule_strengths, rules.RULE_STRENGTHS_SQL, ["file_path", "rule_base", "rule_no"]),
    (rules.consequent_strengths, rules.CONSEQUENT_STRENGTHS_SQL, ["file_path", "rule_base"]),
    (rules.mamdani_entity_scores, rules.MAMDANI_ENTITY_SCORES_SQL, ["file_path"]),
    (rules.mamdani_observation_scores, rules.MAMDANI_OBSERVATION_SCORES_SQL, ["obs_id"]),
    (rules.confusion_matrix, rules.CONFUSION_MATRIX_SQL, ["tn"]),
    (rules.binary_metrics, rules.BINARY_METRICS_SQL, ["tpr"]),
    (rules.roc_curve, rules.ROC_CURVE_SQL, ["point_no"]),
    (rules.roc_auc, rules.ROC_AUC_SQL, ["auc"]),
    (rules.classification_report, rules.CLASSIFICATION_REPORT_SQL, ["label"]),
    (rules.entity_rule_base_comparison, rules.ENTITY_RULE_BASE_COMPARISON_SQL, ["rule_base"]),
    (rules.observation_rule_base_comparison, rules.OBSERVATION_RULE_BASE_COMPARISON_SQL, ["rule_base"]),
]


@pytest.mark.parametrize("job,sql,keys", MORE, ids=[c[0].__name__ for c in MORE])
def test_more_jobs_match_reference_sql(spark, medium_dir, job, sql, keys):
    assert_same_rows(job(spark, medium_dir), duck_query(medium_dir, sql), keys)


OVER_TIME = [
    (observations.carried_forward_observations, observations.CARRIED_FORWARD_OBSERVATIONS_SQL, ["obs_id"]),
    (observations.alert_lead_time, observations.ALERT_LEAD_TIME_SQL, ["file_path"]),
    (observations.late_arrival_profile, observations.LATE_ARRIVAL_PROFILE_SQL, ["file_path", "month"]),
    (observations.entity_measure_drift, observations.ENTITY_MEASURE_DRIFT_SQL, ["measure", "month"]),
    (observations.charting_fault_repair, observations.CHARTING_FAULT_REPAIR_SQL, ["file_path", "measure"]),
    (observations.early_warning_windows, observations.EARLY_WARNING_WINDOWS_SQL, ["obs_id"]),
    (rules.rule_contribution_report, rules.RULE_CONTRIBUTION_REPORT_SQL, ["rule_base", "rule_no"]),
    (rules.rule_base_threshold_sweep, rules.RULE_BASE_THRESHOLD_SWEEP_SQL, ["rule_base", "step"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", OVER_TIME, ids=[c[0].__name__ for c in OVER_TIME])
def test_jobs_over_time_match_reference_sql(spark, folder, job, sql, keys):
    base_dir = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, base_dir), duck_query(base_dir, sql), keys)
