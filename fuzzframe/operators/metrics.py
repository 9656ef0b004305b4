"""Classification metrics as aggregations, optionally per group.

Every function takes optional grouping columns, so one call evaluates many
rule bases, models or epochs at once.  Zero denominators give 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuzzframe.functions.columns import ratio_or_zero
from fuzzframe.operators.ordering import running_sums
from fuzzframe.session import materialize


def confusion_counts(df: DataFrame, label: str = "sepsis_icd", predicted: str = "predicted",
                     groups: Sequence[str] = ()) -> DataFrame:
    """tn, fp, fn, tp (and n_rows) in one aggregation per group."""
    aggs = [*_cells(F.col(label), F.col(predicted)), F.count(F.lit(1)).alias("n_rows")]
    return df.groupBy(*groups).agg(*aggs) if groups else df.agg(*aggs)


def _cells(y: F.Column, p: F.Column) -> list[F.Column]:
    return [F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 0) & (p == 1)).alias("fp"),
            F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp")]


def rate_columns(tn="tn", fp="fp", fn="fn", tp="tp") -> dict[str, F.Column]:
    tn, fp, fn, tp = F.col(tn), F.col(fp), F.col(fn), F.col(tp)
    return {
        "tpr": ratio_or_zero(tp, tp + fn), "fpr": ratio_or_zero(fp, fp + tn),
        "tnr": ratio_or_zero(tn, tn + fp), "fnr": ratio_or_zero(fn, fn + tp),
        "accuracy": ratio_or_zero(tp + tn, tp + tn + fp + fn),
        "precision": ratio_or_zero(tp, tp + fp), "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def binary_metrics(confusion: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """TPR, FPR, TNR, FNR, accuracy, precision and F1 from confusion counts."""
    rates = rate_columns()
    return confusion.select(*groups, *[v.alias(k) for k, v in rates.items()])


def score_counts(df: DataFrame, label: str, score: str, groups: Sequence[str] = ()) -> DataFrame:
    """Positives and negatives per distinct score (tied scores form one point)."""
    y = F.col(label)
    return (df.where(F.col(score).isNotNull() & y.isNotNull())
            .groupBy(*groups, score)
            .agg(F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")))


def _with_group(df: DataFrame, groups: Sequence[str]) -> tuple[DataFrame, list[str], list[str]]:
    """Give an ungrouped table a constant group column, so every path is an equi-join."""
    if groups:
        return df, list(groups), list(groups)
    return df.withColumn("_all", F.lit(0)), ["_all"], []


def roc_curve(df: DataFrame, label: str = "sepsis_icd", score: str = "score",
              groups: Sequence[str] = ()) -> DataFrame:
    """FPR and TPR of ``score >= t`` at every distinct threshold, plus the origin point.

    ``point_no`` numbers points by descending threshold from 0 (the origin has a
    NULL threshold).  Collinear points are kept.
    """
    df, keys, out_keys = _with_group(df, groups)
    # Written once: the class totals and the running sums both read the per-score counts.
    counts = materialize(score_counts(df, label, score, keys), "roc_counts")
    totals = counts.groupBy(*keys).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    run = running_sums(counts, keys, score, ["pos", "neg"], descending=True, written=True)
    points = run.join(totals, keys).select(
        *out_keys, (F.col("_index") + 1).cast("int").alias("point_no"), F.col(score).alias("threshold"),
        ratio_or_zero(F.col("cum_neg"), F.col("N")).alias("fpr"),
        ratio_or_zero(F.col("cum_pos"), F.col("P")).alias("tpr"))
    origin = totals.select(*out_keys, F.lit(0).alias("point_no"), F.lit(None).cast("double").alias("threshold"),
                           F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(points)


def roc_auc(df: DataFrame, label: str = "sepsis_icd", score: str = "score",
            groups: Sequence[str] = ()) -> DataFrame:
    """Trapezoid area under the ROC curve: the share of positive-negative pairs ranked right.

    For each distinct score, its negatives pair with every positive scored
    higher and with half of the positives at the same score.  NULL with only
    one class present.
    """
    df, keys, out_keys = _with_group(df, groups)
    return _area(running_sums(score_counts(df, label, score, keys), keys, score, ["pos"]), keys, out_keys)


def _area(run: DataFrame, keys: Sequence[str], out_keys: Sequence[str]) -> DataFrame:
    """AUC from the positives and negatives of each score with the running sum of positives from the top."""
    above = F.col("cum_pos") - F.col("pos")
    summed = run.groupBy(*keys).agg(F.sum(F.col("neg") * (above + F.col("pos") / F.lit(2.0))).alias("_u"),
                                    F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    auc = F.when((F.col("P") == 0) | (F.col("N") == 0), F.lit(None).cast("double")) \
        .otherwise(F.col("_u") / (F.col("P").cast("double") * F.col("N").cast("double")))
    return summed.select(*out_keys, auc.alias("auc"))


def classification_report(df: DataFrame, label: str = "sepsis_icd", predicted: str = "predicted") -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted averages."""
    c = confusion_counts(df, label, predicted)
    tn, fp, fn, tp = F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp")
    p1, r1 = ratio_or_zero(tp, tp + fp), ratio_or_zero(tp, tp + fn)
    p0, r0 = ratio_or_zero(tn, tn + fn), ratio_or_zero(tn, tn + fp)
    f1_1, f1_0 = ratio_or_zero(2 * tp, 2 * tp + fp + fn), ratio_or_zero(2 * tn, 2 * tn + fn + fp)
    s1, s0 = (tp + fn), (tn + fp)
    total = s0 + s1
    acc = ratio_or_zero(tp + tn, total)
    rows = [
        ("0", p0, r0, f1_0, s0), ("1", p1, r1, f1_1, s1), ("accuracy", acc, acc, acc, total),
        ("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total),
        ("weighted avg", ratio_or_zero(p0 * s0 + p1 * s1, total), ratio_or_zero(r0 * s0 + r1 * s1, total),
         ratio_or_zero(f1_0 * s0 + f1_1 * s1, total), total),
    ]
    structs = [F.struct(F.lit(n).alias("label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("bigint").alias("support")) for n, p, r, f, s in rows]
    return c.select(F.inline(F.array(*structs)))


def rounded_metrics(df: DataFrame, label: str = "sepsis_icd", score: str = "score",
                    groups: Sequence[str] = ()) -> DataFrame:
    """Metrics of an unbounded score turned into classes by rounding half to even.

    A class other than 0 or 1 sits in no confusion cell but still counts
    against accuracy (``n_out_of_range``).
    """
    cls = F.bround(F.col(score)).cast("bigint")
    y = F.col(label)
    base = df.where(y.isNotNull())
    aggs = [*_cells(y, cls), F.count_if(~cls.isin(0, 1) | cls.isNull()).alias("n_out_of_range"),
            F.count(F.lit(1)).alias("_all")]
    c = base.groupBy(*groups).agg(*aggs) if groups else base.agg(*aggs)
    rates = rate_columns()
    return c.select(*groups, "tn", "fp", "fn", "tp", "n_out_of_range",
                    (F.lit(100.0) * ratio_or_zero(F.col("tn") + F.col("tp"), F.col("_all"))).alias("accuracy_pct"),
                    rates["tpr"].alias("tpr"), rates["fpr"].alias("fpr"),
                    rates["precision"].alias("precision"), rates["f1"].alias("f1"))


def compare_classifiers(scored: DataFrame, group: str, label: str = "sepsis_icd", score: str = "score",
                        predicted: str = "predicted", fired: str | None = "fired") -> DataFrame:
    """Confusion counts, rates, AUC and (optionally) the no-rule-fired count per group.

    The rows are scored and counted once, by score and outcome; every figure comes from these counts.
    """
    silent = ~F.col(fired) if fired is not None else F.lit(False)
    counts = materialize(scored.groupBy(group, score).agg(
        *_cells(F.col(label), F.col(predicted)), F.count(F.lit(1)).alias("n_rows"),
        F.count_if(silent).alias("no_rule_fired"),
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")), "score_counts")
    conf = counts.groupBy(group).agg(*[F.sum(c).alias(c) for c in ("tn", "fp", "fn", "tp", "n_rows", "no_rule_fired")])
    rates = rate_columns()
    ranked = running_sums(counts.where(F.col(score).isNotNull()).select(group, score, "pos", "neg"), [group], score,
                          ["pos"], written=True)
    out = conf.join(_area(ranked, [group], [group]), group, "left")
    cols = [group, F.col("n_rows").cast("bigint").alias("n_rows"), "tn", "fp", "fn", "tp",
            *[v.alias(k) for k, v in rates.items()], "auc"]
    if fired is not None:
        cols.append(F.col("no_rule_fired").cast("bigint").alias("no_rule_fired"))
    return out.select(*cols)


def threshold_sweep(scored: DataFrame, group: str, names: Sequence[str], label: str = "sepsis_icd", score: str = "score",
                    steps: int = 100) -> DataFrame:
    """Confusion counts and rates of ``score >= step / steps`` for every name of ``group`` and step from 0.

    Rows are counted once, by the last step that they reach.  Scores are compared as decimal
    numbers of nine places, so that a score equal to a threshold reaches it.
    """
    reached = F.floor(F.col(score).cast("decimal(12,9)") * steps).cast("int").alias("reached")
    counts = scored.groupBy(group, reached).agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    grid = scored.sparkSession.createDataFrame([(n,) for n in names], f"{group} string").select(
        group, F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("step"))
    above = F.col("reached") >= F.col("step")

    def total(side: str, taken: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(taken, F.col(side))), F.lit(0))

    # At most steps + 1 rows per name on either side.
    conf = grid.join(counts, group, "left").groupBy(group, "step").agg(
        total("neg", ~above).alias("tn"), total("neg", above).alias("fp"), total("pos", ~above).alias("fn"), total("pos", above).alias("tp"))
    return conf.select(group, "step", (F.col("step") / steps).alias("threshold"), "tn", "fp", "fn", "tp",
                       *[v.alias(k) for k, v in rate_columns().items()])
