"""Conventional models on the entity table and on single observations: logistic regression, forests, stacking, search, persistence.

Jobs with a holdout split the entities first.  Medians, scaling bounds, partitions
and terms are then learned from the training rows alone and applied to both parts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuzzframe.functions.columns import ratio_or_zero
from fuzzframe.operators import metrics, models, sugeno
from fuzzframe.operators import model_search as model_search_ops
from fuzzframe.operators.cleaning import fit_medians, impute, minmax_bounds, minmax_scale
from fuzzframe.operators.manifest import class_manifest
from fuzzframe.operators.random_forest import grow_forest
from fuzzframe.operators.sampling import balanced_sample, fold_column, random_split, stratified_split
from fuzzframe.operators.tree_ensembles import NO_FOLD, TreeSettings, grow_ensembles, load_trees, pack_rows, save_trees
from fuzzframe.plans.features import feature_table
from fuzzframe.plans.sugeno import train_by_adam
from fuzzframe.plans.workspace import Workspace
from fuzzframe.schema import CLASSES, LABEL, RANGE_FEATURE_INPUTS, SUGENO_ENTITY_INPUTS, SUGENO_OBS_INPUTS
from fuzzframe.session import materialize, over_all_cores, run_folder
from fuzzframe.sources import csv_lines

SEED = 42
TEST_SHARE = 0.2
FOLDS = 5
INPUTS = SUGENO_ENTITY_INPUTS


def selected_inputs(ws: Workspace) -> DataFrame:
    """Labelled repaired entities with the five inputs, min-max scaled over all entities."""
    cleaned = ws.model_table(INPUTS)
    scaled = minmax_scale(cleaned, minmax_bounds(cleaned, INPUTS))
    return scaled.where(F.col(LABEL).isNotNull())


def labelled_entities(ws: Workspace, inputs: Sequence[str]) -> DataFrame:
    """Labelled entities with their raw inputs."""
    return ws.entity_columns(["file_path", LABEL, *inputs]).where(F.col(LABEL).isNotNull())


def training_rows(rows: DataFrame) -> DataFrame:
    return rows.where(~F.col("is_test"))


def fill_from_training(rows: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Null inputs become the median of the training rows."""
    return impute(rows, fit_medians(training_rows(rows), inputs))


def scale_from_training(rows: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Inputs scaled by the smallest and greatest value of the training rows."""
    return minmax_scale(rows, minmax_bounds(training_rows(rows), inputs))


def split_rows(rows: DataFrame, key: str, inputs: Sequence[str]) -> DataFrame:
    """Labelled ``rows`` with a stratified ``is_test`` flag and filled inputs; the split is written once."""
    split = stratified_split(rows, LABEL, key, TEST_SHARE, SEED)
    return fill_from_training(materialize(split, "model_inputs"), inputs)


def split_entities(ws: Workspace) -> DataFrame:
    """Labelled entities, split and filled."""
    return split_rows(labelled_entities(ws, INPUTS), "file_path", INPUTS)


def split_inputs(ws: Workspace) -> DataFrame:
    """``split_entities`` with scaled inputs."""
    return scale_from_training(split_entities(ws), INPUTS)


def fuzzy_split(ws: Workspace, others: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    """The fuzzy feature table with an unstratified ``is_test`` flag and stratified training folds.

    ``others`` are unlabelled entities that get their features the same way, as further test rows.
    """
    split = random_split(labelled_entities(ws, RANGE_FEATURE_INPUTS), "file_path", TEST_SHARE, SEED)
    if others is not None:
        split = split.unionByName(others.select("file_path", F.lit(None).cast("int").alias(LABEL), *RANGE_FEATURE_INPUTS,
                                                F.lit(True).alias("is_test")))
    rows = fill_from_training(materialize(split, "model_inputs"), RANGE_FEATURE_INPUTS)
    table, cols = feature_table(rows, training_rows(rows))
    train = fold_column(training_rows(table), LABEL, "file_path", FOLDS, SEED)
    test = table.where(F.col("is_test")).withColumn("fold", F.lit(-1))
    return materialize(train.unionByName(test), "fuzzy_features"), cols


def _label_double(df: DataFrame) -> DataFrame:
    return df.withColumn(LABEL, F.col(LABEL).cast("double"))


def _pipeline_lr(n_rows: int, inputs: Sequence[str] = INPUTS) -> Pipeline:
    return Pipeline(stages=[models.assembler(inputs, "features"), models.logistic_regression(n_rows, LABEL)])


def logistic_regression_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """L2-penalised logistic regression (C = 1) on all labelled entities; each entity's fitted probability."""
    rows = materialize(_label_double(selected_inputs(Workspace(spark, base_dir))), "lr_rows")
    n = rows.count()
    model = _pipeline_lr(n).fit(rows)
    out = model.transform(rows)
    prob = vector_to_array("probability")[1]
    return out.select("file_path", F.col(LABEL).cast("int").alias(LABEL), prob.alias("probability"),
                      (prob > 0.5).cast("int").alias("predicted"))


def _with_metrics(pred: DataFrame, model_name: str) -> DataFrame:
    """Holdout predictions with the model's holdout metrics attached to every row."""
    scored = pred.withColumn("model", F.lit(model_name))
    conf = metrics.confusion_counts(scored, LABEL, "predicted", ["model"])
    rates = metrics.binary_metrics(conf, ["model"])
    auc = metrics.roc_auc(scored, LABEL, "probability", ["model"])
    summary = rates.join(auc, "model")
    return scored.join(F.broadcast(summary), "model")  # one row


def _forest_predictions(train: DataFrame, test: DataFrame, key: str, inputs: Sequence[str] = INPUTS) -> DataFrame:
    """A 100-tree random forest grown on ``train``; class-1 probability and predicted class of ``test``."""
    forest = model_search_ops.TreeEnsemble(grow_forest(train, key, inputs, LABEL, seed=SEED))
    return model_search_ops.with_probability(test, forest, inputs).select(key, F.col(LABEL).cast("int").alias(LABEL), "probability", "predicted")


def logistic_regression_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic regression fitted on the stratified training split; holdout predictions and metrics."""
    data = _label_double(split_inputs(Workspace(spark, base_dir)))
    train, test = data.where(~F.col("is_test")), data.where(F.col("is_test"))
    model = _pipeline_lr(train.count()).fit(train)
    return _with_metrics(models.predictions(model, test, ["file_path"], LABEL), "logistic_regression")


def random_forest_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """A 100-tree random forest fitted on the training split; holdout predictions, metrics and a report per class."""
    data = _label_double(split_inputs(Workspace(spark, base_dir)))
    train, test = data.where(~F.col("is_test")), data.where(F.col("is_test"))
    pred = _forest_predictions(train, test, "file_path")
    figures = [F.max(F.when(F.col("label") == k, F.col(c))).alias(f"{c}_{k}") for k in "01" for c in ("precision", "recall", "f1", "support")]
    report = metrics.classification_report(pred).groupBy(F.lit("random_forest").alias("model")).agg(*figures)
    return _with_metrics(pred, "random_forest").join(F.broadcast(report), "model")  # one row


def _fuzzy_parts(ws: Workspace):
    data, cols = fuzzy_split(ws)
    data = _label_double(data)
    return data.where(F.col("fold") >= 0), data.where(F.col("fold") < 0), cols


def _fit_neural(stages: Sequence, train: DataFrame) -> PipelineModel:
    """Fit a pipeline with a neural classifier, which passes over ``train`` some hundred times."""
    return Pipeline(stages=list(stages)).fit(over_all_cores(train, train.count(), "file_path"))


def mlp_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neural classifier (one hidden layer of 100 units) on the fuzzy features; holdout predictions."""
    train, test, cols = _fuzzy_parts(Workspace(spark, base_dir))
    model = _fit_neural([*models.scaled_stages(cols), models.mlp(len(cols), LABEL)], train)
    return _with_metrics(models.predictions(model, test, ["file_path"], LABEL), "neural_network")


def stacking_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows with a fitted neural classifier's class and class probabilities appended."""
    train, test, cols = _fuzzy_parts(Workspace(spark, base_dir))
    stages = [*models.scaled_stages(cols), *models.stacking_stages(len(cols), LABEL)]
    model = _fit_neural(stages, train)
    out = model.transform(train.unionByName(test))
    probs = vector_to_array("stack_probability")
    return out.select("file_path", F.col(LABEL).cast("int").alias(LABEL), *cols,
                      F.col("stack_prediction").cast("int").alias("stack_prediction"),
                      probs[0].alias("stack_probability_0"), probs[1].alias("stack_probability_1"))


def _grow_trees(train: DataFrame, cols: Sequence[str]) -> model_search_ops.TreeEnsemble:
    """Extremely randomized trees grown on ``train``."""
    blocks = materialize(pack_rows(train, "file_path", cols, LABEL), "packed_rows")
    return model_search_ops.TreeEnsemble(grow_ensembles(blocks, len(cols), [(TreeSettings(), NO_FOLD)], SEED)[0])


def _train_and_score(train: DataFrame, test: DataFrame, cols: Sequence[str], name: str) -> DataFrame:
    """Extremely randomized trees grown on ``train``; predictions and metrics for ``test``."""
    scored = model_search_ops.with_probability(test, _grow_trees(train, cols), cols)
    return _with_metrics(scored.select("file_path", F.col(LABEL).cast("int").alias(LABEL), "probability", "predicted"), name)


def randomized_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extremely randomized trees on the fuzzy features fitted on the training rows; holdout predictions and metrics."""
    return _train_and_score(*_fuzzy_parts(Workspace(spark, base_dir)), "randomized_trees")


def _fit_stacking(train: DataFrame, cols: Sequence[str]) -> PipelineModel:
    """Scaling and the neural classifier whose class and class probabilities widen the features."""
    return _fit_neural([*models.scaled_stages(cols), *models.stacking_stages(len(cols), LABEL, SEED)], train)


def _stacked_rows(stacking: PipelineModel, rows: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """``rows`` with the widened features as columns, written once, and the names of these."""
    names = [f"stacked_{n}" for n in range(len(cols) + 3)]  # the class and both class probabilities are added
    values = vector_to_array("stacked_features")
    wide = stacking.transform(rows).select("file_path", LABEL, "fold", *[values[n].alias(c) for n, c in enumerate(names)])
    return materialize(wide, "stacked_rows"), names


def stacked_ensemble(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neural classifier stacked into extremely randomized trees under one seed; holdout predictions and metrics."""
    train, test, cols = _fuzzy_parts(Workspace(spark, base_dir))
    rows, names = _stacked_rows(_fit_stacking(train, cols), train.unionByName(test), cols)
    return _train_and_score(rows.where("fold >= 0"), rows.where("fold < 0"), names, "stacked_ensemble")


def cross_validated_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean accuracy of the extremely randomized trees over five stratified folds of the training rows, all fitted together."""
    train, _, cols = _fuzzy_parts(Workspace(spark, base_dir))
    blocks = materialize(pack_rows(train, "file_path", cols, LABEL, "fold"), "packed_rows")
    score = model_search_ops.cross_validated(blocks, len(cols), [TreeSettings()], FOLDS, SEED)[0]
    return spark.createDataFrame([("randomized_trees", FOLDS, float(score))], "pipeline string, folds int, mean_accuracy double")


def _search(ws: Workspace, rounds: int, population: int):
    """All candidates from best to worst, and all rows scored by the best one, which is fitted on all training rows."""
    train, test, cols = _fuzzy_parts(ws)
    blocks = materialize(pack_rows(train, "file_path", cols, LABEL, "fold"), "packed_rows")
    found = model_search_ops.search(blocks, len(cols), rounds, population, FOLDS, seed=SEED)
    found.sort(key=lambda c: (-c[2], c[0], model_search_ops.settings_json(c[1])))
    best = model_search_ops.fit_models(blocks, len(cols), [(found[0][1], NO_FOLD)], SEED)[0]
    scored = model_search_ops.with_probability(train.unionByName(test), best, cols).withColumn("is_test", F.col("fold") < 0)
    holdout = scored.where("is_test").agg(F.avg((F.col("predicted") == F.col(LABEL)).cast("int"))).first()[0]
    return found, scored, holdout


def model_search(spark: SparkSession, base_dir: str, rounds: int = 5, population: int = 50) -> DataFrame:
    """Every searched candidate with its cross-validated accuracy; the refitted best carries its holdout accuracy."""
    found, _, holdout = _search(Workspace(spark, base_dir), rounds, population)
    rows = [(rank, number, type(settings).__name__.removesuffix("Settings").lower(), model_search_ops.settings_json(settings), float(score),
             holdout if rank == 1 else None) for rank, (number, settings, score) in enumerate(found, 1)]
    return spark.createDataFrame(rows, "rank int, round int, family string, settings string, cv_accuracy double, holdout_accuracy double")


def fuzzy_feature_model_selection(spark: SparkSession, base_dir: str, rounds: int = 5, population: int = 50) -> DataFrame:
    """Expand the inputs into fuzzy degrees and a rule signal, search models, and return each entity scored by the best one."""
    found, scored, holdout = _search(Workspace(spark, base_dir), rounds, population)
    _, settings, score = found[0]
    return scored.select("file_path", F.col(LABEL).cast("int").alias(LABEL), "is_test", "probability", "predicted",
                         F.lit(model_search_ops.settings_json(settings)).alias("settings"), F.lit(float(score)).alias("cv_accuracy"),
                         F.lit(holdout).alias("holdout_accuracy"))


def incoming_entities(ws: Workspace, inputs: Sequence[str]) -> DataFrame:
    """One row per newly arrived file with parsed rows: their number and the mean of each input."""
    parsed = csv_lines.typed_rows(csv_lines.parse_inbox(ws.table("csv_lines"), ws.table("patient_files")))
    return parsed.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_rows"), *[F.avg(c).alias(c) for c in inputs])


def save_and_reload(spark: SparkSession, fitted: PipelineModel, job: str) -> PipelineModel:
    """The model as it comes back from the shared folder."""
    path = run_folder(spark, job)
    fitted.write().overwrite().save(path)
    return PipelineModel.load(path)


def model_persist_reload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the stacked ensemble, save and reload it, and score newly arrived patient files with both copies."""
    ws = Workspace(spark, base_dir)
    data, cols = fuzzy_split(ws, incoming_entities(ws, RANGE_FEATURE_INPUTS))
    data = _label_double(data)
    arrived, train = data.where(F.col(LABEL).isNull()), data.where(F.col("fold") >= 0)
    stacking = _fit_stacking(train, cols)
    rows, names = _stacked_rows(stacking, train, cols)
    trees = _grow_trees(rows, names)
    saved = run_folder(spark, "stacked_ensemble_trees")
    save_trees(spark, trees.trees, saved)

    def predict(stacking: PipelineModel, trees: model_search_ops.TreeEnsemble, when: str) -> DataFrame:
        wide, _ = _stacked_rows(stacking, arrived, cols)
        return model_search_ops.with_probability(wide, trees, names).select(
            "file_path", F.col("predicted").alias(f"predicted_{when}"), F.col("probability").alias(f"probability_{when}"))

    before = predict(stacking, trees, "before")
    after = predict(save_and_reload(spark, stacking, "stacked_ensemble_model"), model_search_ops.TreeEnsemble(load_trees(spark, saved)), "after")
    joined = before.join(after, "file_path")
    return joined.withColumn("same", (F.col("predicted_before") == F.col("predicted_after"))
                             & (F.abs(F.col("probability_before") - F.col("probability_after")) < 1e-12))


def fit_patient_model(ws: Workspace) -> PipelineModel:
    """The logistic regression of ``logistic_regression_fit`` as one model that takes raw entity means."""
    entities = ws.entity_columns(["file_path", LABEL, *INPUTS])
    prepare = models.filled_and_scaled(fit_medians(entities, INPUTS), minmax_bounds(entities, INPUTS))
    rows = _label_double(entities.where(F.col(LABEL).isNotNull()))
    assemble = models.assembler([f"scaled__{c}" for c in INPUTS], "features")
    return Pipeline(stages=[prepare, assemble, models.logistic_regression(rows.count(), LABEL)]).fit(rows)


def inbox_patient_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score newly arrived patient files with the saved logistic model of the patients already loaded.

    Medians and scaling bounds are saved with the model, so a file's score depends on no other new file.
    """
    ws = Workspace(spark, base_dir)
    model = save_and_reload(spark, fit_patient_model(ws), "patient_model")
    probability = vector_to_array("probability")[1]
    return model.transform(incoming_entities(ws, INPUTS)).select(
        "file_path", "n_rows", probability.alias("probability"), (probability > 0.5).cast("int").alias("predicted"))


def _least_squares_weights(rows: DataFrame) -> Sequence[float]:
    return sugeno.fit_least_squares(rows, sugeno.ENTITY_RULES, LABEL)[0]


def _adam_weights(rows: DataFrame) -> Sequence[float]:
    return train_by_adam(rows, sugeno.ENTITY_RULES, "file_path")[-1]


def rank_models(filled: DataFrame, sugeno_weights: Callable[[DataFrame], Sequence[float]]) -> DataFrame:
    """Sugeno model, logistic regression and random forest, fitted on the training rows and ranked by holdout accuracy.

    ``filled`` has keys, labels, raw inputs without nulls, and ``is_test``;
    ``sugeno_weights`` fits the rule weights from the activations of the training rows.
    """
    data = _label_double(scale_from_training(filled, INPUTS))
    train, test = data.where(~F.col("is_test")), data.where(F.col("is_test"))
    lr = _pipeline_lr(train.count()).fit(train)
    preds = [models.predictions(lr, test, ["file_path"], LABEL).withColumn("model", F.lit("logistic_regression")),
             _forest_predictions(train, test, "file_path").withColumn("model", F.lit("random_forest"))]
    sug = sugeno.prepare(filled, sugeno.fit_gaussian_terms(training_rows(filled), INPUTS), sugeno.ENTITY_RULES)
    score = sugeno.weighted_score(sugeno.ENTITY_RULES, sugeno_weights(training_rows(sug)))
    preds.append(sug.where(F.col("is_test")).select(
        "file_path", F.col(LABEL).cast("int").alias(LABEL), score.alias("probability"),
        F.bround(score).cast("int").alias("predicted"), F.lit("sugeno").alias("model")))
    allp = preds[0].unionByName(preds[1]).unionByName(preds[2])
    conf = metrics.confusion_counts(allp, LABEL, "predicted", ["model"])
    rates = metrics.binary_metrics(conf, ["model"])
    auc = metrics.roc_auc(allp, LABEL, "probability", ["model"])
    # A score that rounds to neither class is an error, so all rows count.
    share = ratio_or_zero(F.col("tp") + F.col("tn"), F.col("n_rows"))
    board = rates.drop("accuracy").join(auc, "model").join(conf.select("model", "n_rows", share.alias("accuracy")), "model")
    rows = board.collect()
    ordered = sorted(rows, key=lambda r: (-r["accuracy"], r["model"]))
    out = [(i + 1, r["model"], int(r["n_rows"]), r["accuracy"], r["precision"], r["tpr"], r["f1"], r["auc"])
           for i, r in enumerate(ordered)]
    return filled.sparkSession.createDataFrame(out, "rank int, model string, n_test bigint, accuracy double, precision double, "
                                      "recall double, f1 double, auc double")


def model_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sugeno model, logistic regression and random forest ranked by accuracy on one stratified holdout."""
    return rank_models(split_entities(Workspace(spark, base_dir)), _least_squares_weights)


def balanced_sample_model_comparison(spark: SparkSession, base_dir: str, k: int = 750, seed: int = SEED) -> DataFrame:
    """Draw ``k`` files per class, train the three models on their entity means, and rank them by holdout accuracy.

    The Sugeno model is trained by Adam.  If a class has fewer than ``k`` files, as many are drawn from each
    class as the smallest has; ``files_per_class`` tells the number.
    """
    ws = Workspace(spark, base_dir)
    manifest = class_manifest(ws.table("patient_files")).where(F.col("class_name").isin(CLASSES))
    sizes = [r["count"] for r in manifest.groupBy("class_name").count().collect()]  # two classes
    drawn = max(1, min([k, *sizes]))
    sample = materialize(balanced_sample(manifest, "class_name", drawn, seed, classes=CLASSES), "sampled_files")
    rows = ws.entities_of(sample, INPUTS).where(F.col(LABEL).isNotNull()).select("file_path", LABEL, *INPUTS)
    return rank_models(split_rows(rows, "file_path", INPUTS), _adam_weights).withColumn("files_per_class", F.lit(drawn))


def observation_baseline_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic regression and a random forest on single observations, compared on one stratified holdout."""
    latest = Workspace(spark, base_dir).latest_plan.where(F.col(LABEL).isNotNull())
    rows = materialize(latest.select("obs_id", F.col(LABEL).cast("int").alias(LABEL), *SUGENO_OBS_INPUTS), "observation_inputs")
    scaled = scale_from_training(split_rows(rows, "obs_id", SUGENO_OBS_INPUTS), SUGENO_OBS_INPUTS)
    data = materialize(_label_double(scaled), "scaled_observations")
    train, test = training_rows(data), data.where(F.col("is_test"))
    n_train = train.count()
    linear = models.predictions(_pipeline_lr(n_train, SUGENO_OBS_INPUTS).fit(train), test, ["obs_id"], LABEL)
    forest = _forest_predictions(train, test, "obs_id", SUGENO_OBS_INPUTS)
    scored = [linear.withColumn("model", F.lit("logistic_regression")), forest.withColumn("model", F.lit("random_forest"))]
    counts = metrics.confusion_counts(scored[0].unionByName(scored[1]), LABEL, "predicted", ["model"])
    return counts.select("model", F.lit(n_train).cast("bigint").alias("n_train"), F.col("n_rows").alias("n_test"),
                         (F.col("fn") + F.col("tp")).alias("n_test_positive"), "tn", "fp", "fn", "tp",
                         ratio_or_zero(F.col("tn") + F.col("tp"), F.col("n_rows")).alias("accuracy"))
