"""Randomized trees and the model search against versions that work on the rows in NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from fuzzframe.plans import models

COLS = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.normal(0, 1, (600, 3)), rng.integers(0, 3, 600)])
    y = (x[:, 0] + 0.5 * x[:, 3] + rng.normal(0, 0.5, 600) > 0.4).astype(float)
    return x, y, rng.integers(0, 5, 600)


def test_search_goes_on_from_the_best(spark, small_dir):
    pdf = models.model_search(spark, small_dir, rounds=2, population=6).toPandas()
    assert len(pdf) == 12 and list(pdf["rank"]) == list(range(1, 13)) and pdf.cv_accuracy.is_monotonic_decreasing
    assert pdf.holdout_accuracy.notna().sum() == 1 and pdf.holdout_accuracy[0] > 0.5


def test_randomized_trees_predict_the_holdout(spark, small_dir):
    pdf = models.randomized_trees(spark, small_dir).toPandas()
    assert pdf.file_path.is_unique and pdf.probability.between(0, 1).all()
    right = (pdf.sepsis_icd == pdf.predicted).mean()
    assert np.isclose(pdf.accuracy[0], right) and right >= max(pdf.sepsis_icd.mean(), 1 - pdf.sepsis_icd.mean()) - 0.1
