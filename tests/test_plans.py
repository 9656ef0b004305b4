"""Physical plans: scoring is a pure projection, scans prune columns, profiles shuffle only aggregated rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fuzzframe.operators import mamdani, profiling
from fuzzframe.plans.workspace import Workspace
from fuzzframe.schema import ENTITY_RULE_INPUTS, LABEL, MEASURES


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scan_input(spark, small_dir):
    path = os.path.join(small_dir, "chart_rows.parquet")
    return spark.read.parquet(path).select("obs_id", LABEL, *ENTITY_RULE_INPUTS)


def test_mamdani_scoring_is_one_projection_without_python(spark, small_dir):
    ws = Workspace(spark, small_dir)
    terms = mamdani.load_terms(ws.table("fuzzy_terms"), "entity")
    bases = list(mamdani.load_rule_bases(ws.table("fuzzy_rules"), "entity").values())
    scored = mamdani.score_table(_scan_input(spark, small_dir), terms, bases)
    plan = _plan(scored.select("obs_id", *[f"score__{b.name}" for b in bases]))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_scan_reads_only_the_needed_columns_and_pushes_filters(spark, small_dir):
    df = _scan_input(spark, small_dir).where(F.col("heart_rate") > 100)
    plan = df._jdf.queryExecution().executedPlan().toString()
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "bp_diastolic" not in read_schema and "temp" not in read_schema
    assert "PushedFilters" in plan and "heart_rate" in plan[plan.index("PushedFilters"):].split("\n")[0]


def test_correlation_shuffles_partial_aggregates_only(spark, small_dir):
    ent = Workspace(spark, small_dir).entities
    plan = _plan(profiling.correlation_matrix(ent, MEASURES))
    # One aggregation serves both orientations of every pair, and it is partial before its shuffle.
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_regr_sxy" in plan
