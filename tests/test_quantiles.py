"""Exact quantiles by bracketing, checked against NumPy's linear interpolation."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from fuzzframe.operators.quantiles import exact_medians, exact_quantiles

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]


def _table(spark, n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        skewed = rng.lognormvariate(0, 2) if rng.random() > 0.1 else None
        ties = float(rng.choice([1, 2, 2, 2, 3, 50])) if rng.random() > 0.3 else None
        rows.append((i, skewed, ties, None, 4.5 if i == 17 else None, rng.uniform(-1e6, 1e6)))
    return spark.createDataFrame(rows, "id int, skewed double, ties double, empty double, single double, wide double")


@pytest.mark.parametrize("max_fetch,buckets", [(20_000, 1024), (5, 8), (50, 3)])
def test_quantiles_match_numpy(spark, max_fetch, buckets):
    df = _table(spark)
    cols = ["skewed", "ties", "empty", "single", "wide"]
    got = exact_quantiles(df.repartition(7), cols, PROBS, accuracy=50, max_fetch=max_fetch, buckets=buckets)
    pdf = df.toPandas()
    for c in cols:
        vals = pdf[c].dropna().to_numpy()
        if len(vals) == 0:
            assert got[c] == [None] * len(PROBS)
            continue
        want = np.quantile(vals, PROBS)
        for g, w in zip(got[c], want):
            assert math.isclose(g, w, rel_tol=1e-12, abs_tol=1e-12), (c, g, w)


def test_even_count_median_is_mean_of_middle_values(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert exact_medians(df, ["x"], max_fetch=1, buckets=2) == {"x": 2.5}
