"""Constant columns, empty tables, absent classes, batch rules and the removal of intermediate tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fuzzframe.operators import metrics, profiling
from fuzzframe.operators.sampling import balanced_sample
from fuzzframe.session import materialize, remove_run_tables


def test_a_constant_column_has_no_correlation_and_no_density(spark):
    df = spark.range(100, numPartitions=7).select(F.lit(7.4).alias("same"), F.col("id").cast("double").alias("other"))
    r = {(x.measure_a, x.measure_b): x.r for x in profiling.correlation_matrix(df, ["same", "other"]).collect()}
    assert r["same", "same"] is None and r["same", "other"] is None and r["other", "other"] == pytest.approx(1.0)
    assert {x.measure: x.r for x in profiling.correlation_with(df, ["same"], "other").collect()} == {"same": None}
    assert {x.measure for x in profiling.density_curve(df, ["same", "other"], 5).select("measure").collect()} == {"other"}


def test_roc_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "sepsis_icd int, score double")
    assert metrics.roc_curve(empty).count() == 0 and metrics.roc_auc(empty).count() == 0


def test_a_sample_fails_without_an_expected_class(spark):
    df = spark.createDataFrame([("a", "x"), ("b", "x")], "file_path string, class_name string")
    with pytest.raises(ValueError):
        balanced_sample(df, "class_name", 1, 1, classes=["x", "y"]).count()


def test_intermediate_tables_can_be_removed(spark):
    path = materialize(spark.range(3), "removal_test").inputFiles()[0]
    assert remove_run_tables(spark) > 0
    with pytest.raises(Exception):
        spark.read.parquet(path).count()
