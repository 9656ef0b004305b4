"""Jobs without a fixed SQL result, checked against brute-force NumPy versions, exact properties and round trips."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fuzzframe.operators import sampling as ops
from fuzzframe.plans import models, observations, sampling
from fuzzframe.plans.workspace import Workspace
from fuzzframe.schema import LABEL, SUGENO_ENTITY_INPUTS


def _newton_logistic(x, y, iters=100, others=None):
    """Probabilities, of ``others`` if given, that minimise 0.5 |w|^2 + sum log loss, intercept unpenalised, by Newton's method."""
    xb = np.hstack([x, np.ones((len(x), 1))])
    theta = np.zeros(xb.shape[1])
    penalty = np.eye(xb.shape[1])
    penalty[-1, -1] = 0.0
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-xb @ theta))
        grad = xb.T @ (p - y) + penalty @ theta
        hess = xb.T @ (xb * (p * (1 - p))[:, None]) + penalty
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    if others is not None:
        xb = np.hstack([others, np.ones((len(others), 1))])
    return 1.0 / (1.0 + np.exp(-xb @ theta))


def test_logistic_regression_fit_matches_newton(spark, small_dir):
    got = models.logistic_regression_fit(spark, small_dir).toPandas().sort_values("file_path")
    rows = models.selected_inputs(Workspace(spark, small_dir)).toPandas().sort_values("file_path")
    prob = _newton_logistic(rows[SUGENO_ENTITY_INPUTS].to_numpy(dtype=float), rows[LABEL].to_numpy(dtype=float))
    assert list(got["file_path"]) == list(rows["file_path"])
    np.testing.assert_allclose(got["probability"].to_numpy(), prob, atol=1e-4)
    assert list(got["predicted"]) == [int(p > 0.5) for p in got["probability"]]


def test_stratified_split_sizes_and_shares(spark, medium_dir):
    pdf = sampling.stratified_split(spark, medium_dir).toPandas()
    n = len(pdf)
    test = pdf[pdf["is_test"]]
    assert len(test) == math.ceil(0.2 * n)
    assert pdf["file_path"].is_unique
    counts = pdf[LABEL].value_counts().to_dict()
    quotas = ops.stratified_quotas(counts, 0.2)
    assert test[LABEL].value_counts().to_dict() == {k: v for k, v in quotas.items() if v}
    for lab, c in counts.items():
        assert abs(quotas[lab] - 0.2 * n * c / n) < 1


def test_stratified_quotas_largest_remainder_ties_to_smaller_label():
    assert ops.stratified_quotas({0: 5, 1: 5}, 0.1) == {0: 1, 1: 0}
    assert ops.stratified_quotas({0: 7, 1: 3}, 0.25) == {0: 2, 1: 1}


def test_random_split_exact_size(spark, medium_dir):
    pdf = sampling.random_split(spark, medium_dir).toPandas()
    assert pdf["is_test"].sum() == math.ceil(0.2 * len(pdf))


def test_positions_are_a_permutation_independent_of_partitioning(spark, medium_dir):
    ent = Workspace(spark, medium_dir).entities
    a = ops.shuffled_positions(ent, "file_path", 42).select("file_path", "position").toPandas()
    b = ops.shuffled_positions(ent.repartition(13), "file_path", 42).select("file_path", "position").toPandas()
    assert sorted(a["position"]) == list(range(len(a)))
    merged = a.merge(b, on="file_path")
    assert len(merged) == len(a) and (merged["position_x"] == merged["position_y"]).all()
    other = ops.shuffled_positions(ent, "file_path", 7).select("file_path", "position").toPandas()
    assert not (a.sort_values("file_path")["position"].to_numpy()
                == other.sort_values("file_path")["position"].to_numpy()).all()


def test_epoch_batches(spark, small_dir):
    pdf = sampling.epoch_batches(spark, small_dir, epochs=4, batch_size=32).toPandas()
    n = pdf[pdf["epoch"] == 1]["file_path"].nunique()
    orders = []
    for e in range(1, 5):
        ep = pdf[pdf["epoch"] == e].sort_values("file_path")
        assert sorted(ep["position"]) == list(range(n))
        assert (ep["batch"] == ep["position"] // 32).all()
        sizes = ep["batch"].value_counts().sort_index().to_list()
        assert all(s == 32 for s in sizes[:-1]) and 0 < sizes[-1] <= 32
        orders.append(tuple(ep["position"]))
    assert len(set(orders)) == 4


def test_balanced_sample_takes_k_whole_files_per_class(spark, small_dir):
    pdf = sampling.balanced_entity_sample(spark, small_dir, k=20).toPandas()
    assert pdf.groupby("class_name").size().to_dict() == {"no_sepsis": 20, "sepsis": 20}
    assert pdf["file_path"].is_unique
    with pytest.raises(ValueError):
        sampling.balanced_entity_sample(spark, small_dir, k=10_000).count()


def test_saved_model_predicts_the_same_after_reload(spark, small_dir):
    pdf = models.model_persist_reload(spark, small_dir).toPandas()
    assert len(pdf) > 0 and pdf["same"].all()


def test_holdout_metrics_are_consistent(spark, medium_dir):
    pdf = models.logistic_regression_holdout(spark, medium_dir).toPandas()
    n_test = len(pdf)
    assert n_test == math.ceil(0.2 * len(sampling.stratified_split(spark, medium_dir).toPandas()))
    acc = float((pdf[LABEL] == pdf["predicted"]).mean())
    assert math.isclose(pdf["accuracy"].iloc[0], acc, abs_tol=1e-12)
    majority = max(pdf[LABEL].mean(), 1 - pdf[LABEL].mean())
    assert acc >= majority - 0.05


def test_new_files_are_scored_by_the_saved_model_alone(spark, small_dir):
    got = models.inbox_patient_scoring(spark, small_dir).toPandas().set_index("file_path")
    ws = Workspace(spark, small_dir)
    arrived = models.incoming_entities(ws, SUGENO_ENTITY_INPUTS)
    entities = ws.entities.toPandas()
    known = entities[entities[LABEL].notna()]
    medians, lo, hi = (getattr(entities[SUGENO_ENTITY_INPUTS], f)() for f in ("median", "min", "max"))
    rows = arrived.toPandas().set_index("file_path")
    x = (pd.concat([known[SUGENO_ENTITY_INPUTS], rows[SUGENO_ENTITY_INPUTS]]).fillna(medians) - lo) / (hi - lo)
    assert list(rows.index.sort_values()) == list(got.index.sort_values()) and (rows.n_rows == got.n_rows[rows.index]).all()
    prob = _newton_logistic(x[:len(known)].to_numpy(), known[LABEL].to_numpy(dtype=float), others=x[len(known):].to_numpy())
    np.testing.assert_allclose(got.probability[rows.index], prob, atol=1e-4)
    # A file scored without the others gets the same score.
    one = models.fit_patient_model(ws).transform(arrived.where(F.col("file_path") == rows.index[0])).first()
    assert math.isclose(one.probability[1], got.probability[rows.index[0]], abs_tol=1e-9)


def test_gaps_are_filled_across_time_ranges(spark, small_dir):
    whole = observations.carried_forward_observations(spark, small_dir)
    cut = observations.carried_forward_observations(spark, small_dir, rows_per_range=15)
    assert whole.count() == cut.count() and whole.exceptAll(cut).isEmpty()


def test_random_forest_and_leaderboard_use_one_holdout(spark, small_dir):
    forest = models.random_forest_holdout(spark, small_dir).toPandas()
    board = models.model_leaderboard(spark, small_dir).toPandas().set_index("model")
    assert sorted(board["rank"]) == [1, 2, 3] and (board["n_test"] == len(forest)).all()
    right = (forest[LABEL] == forest["predicted"]).mean()
    of_class = forest[forest[LABEL] == 1]
    assert forest.support_1[0] == len(of_class) and math.isclose(forest.recall_1[0], of_class["predicted"].mean(), abs_tol=1e-12)
    assert math.isclose(board.loc["random_forest", "accuracy"], right, abs_tol=1e-12)


def test_models_on_single_observations_share_one_holdout(spark, small_dir):
    pdf = models.observation_baseline_holdout(spark, small_dir).toPandas().set_index("model")
    labels = Workspace(spark, small_dir).latest.where("sepsis_icd IS NOT NULL").toPandas()["sepsis_icd"]
    assert set(pdf.index) == {"logistic_regression", "random_forest"}
    assert (pdf.n_test == math.ceil(0.2 * len(labels))).all() and (pdf.n_train + pdf.n_test == len(labels)).all()
    assert (pdf.fn + pdf.tp == pdf.n_test_positive).all() and (pdf.tn + pdf.fp + pdf.fn + pdf.tp == pdf.n_test).all()
    assert (abs(pdf.n_test_positive - 0.2 * labels.sum()) <= 1).all()
    assert pdf.accuracy["logistic_regression"] > max(labels.mean(), 1 - labels.mean())


def test_models_are_compared_on_equally_many_files_per_class(spark, small_dir):
    board = models.balanced_sample_model_comparison(spark, small_dir, k=30).toPandas()
    assert list(board["rank"]) == [1, 2, 3] and list(board.accuracy) == sorted(board.accuracy, reverse=True)
    assert set(board.files_per_class) == {30} and board.n_test.nunique() == 1 and board.n_test[0] <= 12
    everything = models.balanced_sample_model_comparison(spark, small_dir).toPandas()
    files = Workspace(spark, small_dir).entities.groupBy("class_name").count().toPandas()
    assert set(everything.files_per_class) == {files["count"].min()}
