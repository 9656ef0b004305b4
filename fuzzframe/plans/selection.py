"""Repair, export, correlation ranking, feature selection and scaling of the entity table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuzzframe.operators.cleaning import DROP_ABOVE, fit_medians, impute, minmax_bounds, minmax_scale, null_counts
from fuzzframe.operators.profiling import correlation_with
from fuzzframe.operators.reshape import melt
from fuzzframe.plans.workspace import ENTITY_CTE, LATEST_CTE, Workspace, cleaned_cte
from fuzzframe.schema import LABEL, MEASURES, OUTCOMES, REQUIRED_OUTCOMES
from fuzzframe.session import run_folder
from fuzzframe.sources.csv_files import double_schema, read_csv_table, write_csv

ENTITY_THRESHOLD = 0.22
OBS_THRESHOLD = 0.15


def export_cleaned(ws: Workspace) -> tuple[str, list[str]]:
    """Write the repaired entity table as CSV with header; return its folder and kept measures."""
    kept = ws.repair.kept
    path = run_folder(ws.spark, "cleaned_entity_export")
    write_csv(ws.cleaned.select("file_path", *kept, LABEL), path)
    return path, kept


def read_cleaned(ws: Workspace, path: str, kept: list[str]) -> DataFrame:
    schema = "file_path string, " + ", ".join(f"{c} double" for c in kept) + f", {LABEL} int"
    return read_csv_table(ws.spark, path, schema)


def cleaned_entity_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repair the entity table, write it as CSV, and return the written rows in long form."""
    ws = Workspace(spark, base_dir)
    path, kept = export_cleaned(ws)
    back = read_cleaned(ws, path, kept)
    return melt(back, ["file_path", LABEL], kept).select("file_path", "measure", "value", LABEL)


def _ranked_correlations(cleaned: DataFrame, kept: list[str]) -> DataFrame:
    corr = correlation_with(cleaned, kept, LABEL)
    order = Window.orderBy(F.col("r").desc_nulls_last(), F.col("measure").asc())
    return corr.select("measure", "r", "n", F.row_number().over(order).cast("int").alias("rank"))


def target_correlation_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every repaired entity measure ranked by its Pearson r with the label (largest first)."""
    ws = Workspace(spark, base_dir)
    return _ranked_correlations(ws.cleaned, ws.repair.kept)


def selected_measures(ws: Workspace, threshold: float = ENTITY_THRESHOLD) -> list[tuple[str, float, int]]:
    """(measure, r, rank) of repaired measures with ``abs(r) > threshold``, outcomes excluded."""
    kept = [c for c in ws.repair.kept if c not in OUTCOMES]
    corr = correlation_with(ws.cleaned, kept, LABEL).where(F.abs(F.col("r")) > threshold).collect()
    ordered = sorted(((r["measure"], r["r"]) for r in corr), key=lambda t: (-t[1], t[0]))
    return [(m, r, i + 1) for i, (m, r) in enumerate(ordered)]


def selected_feature_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the repaired measures beyond the correlation threshold, write them as CSV, return long form."""
    ws = Workspace(spark, base_dir)
    chosen = selected_measures(ws)
    names = [m for m, _, _ in chosen]
    path = run_folder(spark, "selected_feature_export")
    write_csv(ws.cleaned.select("file_path", LABEL, *names), path)
    schema = f"file_path string, {LABEL} int" + "".join(f", {c} double" for c in names)
    back = read_csv_table(spark, path, schema)
    if not names:
        return spark.createDataFrame([], f"file_path string, measure string, value double, r double, "
                                         f"rank int, {LABEL} int")
    meta = {m: (r, k) for m, r, k in chosen}
    long = melt(back, ["file_path", LABEL], names)
    r_expr = F.col("measure")
    r_case = None
    k_case = None
    for m, (r, k) in meta.items():
        r_case = (F.when(r_expr == m, F.lit(r)) if r_case is None else r_case.when(r_expr == m, F.lit(r)))
        k_case = (F.when(r_expr == m, F.lit(k)) if k_case is None else k_case.when(r_expr == m, F.lit(k)))
    return long.select("file_path", "measure", "value", r_case.alias("r"), k_case.cast("int").alias("rank"), LABEL)


def minmax_scaled_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The selected measures scaled to [0, 1] over all entities (a constant measure becomes 0)."""
    ws = Workspace(spark, base_dir)
    names = [m for m, _, _ in selected_measures(ws)]
    if not names:
        return spark.createDataFrame([], "file_path string, measure string, scaled double")
    wide = ws.cleaned.select("file_path", *names)
    scaled = minmax_scale(wide, minmax_bounds(wide, names))
    return melt(scaled, ["file_path"], names, value="scaled")


def observation_feature_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """At observation grain: null share, drop or fill, r with the label after median fill, and selection."""
    ws = Workspace(spark, base_dir)
    rows = ws.outcome_observations
    n, counts = null_counts(rows, MEASURES)
    shares = {c: (counts[c] / n if n else 0.0) for c in MEASURES}
    kept = [c for c in MEASURES if shares[c] <= DROP_ABOVE]
    filled = impute(rows, fit_medians(rows, kept))
    corr = {r["measure"]: r["r"] for r in correlation_with(filled, kept, LABEL).collect()} if kept else {}
    out = []
    for c in MEASURES:
        r = corr.get(c)
        action = "fill" if c in kept else "drop"
        selected = bool(c in kept and r is not None and abs(r) > OBS_THRESHOLD and c not in OUTCOMES)
        out.append((c, float(shares[c]), action, r, selected))
    return spark.createDataFrame(out, "measure string, null_share double, action string, r double, selected boolean")


# Reference SQL (DuckDB dialect) stating what each job returns.

CLEANED_ENTITY_EXPORT_SQL = (
    f"WITH {ENTITY_CTE}, {cleaned_cte()} SELECT file_path, measure, value, {LABEL} FROM cleaned_long")

_CORR = (f"corr AS (SELECT measure, regr_count({LABEL}, value) AS n, regr_sxx({LABEL}, value) AS sxx, "
         f"regr_syy({LABEL}, value) AS syy, regr_sxy({LABEL}, value) AS sxy FROM cleaned_long GROUP BY 1), "
         "rc AS (SELECT measure, CASE WHEN n < 2 OR sxx <= 0 OR syy <= 0 THEN NULL ELSE sxy / sqrt(sxx * syy) END "
         "AS r, CAST(n AS BIGINT) AS n FROM corr)")

TARGET_CORRELATION_RANK_SQL = (
    f"WITH {ENTITY_CTE}, {cleaned_cte()}, {_CORR} SELECT measure, r, n, CAST(row_number() OVER "
    "(ORDER BY r DESC NULLS LAST, measure) AS INTEGER) AS rank FROM rc")

_SELECTED = (
    "sel AS (SELECT measure, r, CAST(row_number() OVER (ORDER BY r DESC, measure) AS INTEGER) AS rank FROM rc "
    f"WHERE abs(r) > {ENTITY_THRESHOLD} AND measure NOT IN ('sirs', 'qsofa'))")

SELECTED_FEATURE_EXPORT_SQL = (
    f"WITH {ENTITY_CTE}, {cleaned_cte()}, {_CORR}, {_SELECTED} "
    f"SELECT c.file_path, c.measure, c.value, s.r, s.rank, c.{LABEL} FROM cleaned_long c JOIN sel s "
    "ON c.measure = s.measure")

MINMAX_SCALED_FEATURES_SQL = (
    f"WITH {ENTITY_CTE}, {cleaned_cte()}, {_CORR}, {_SELECTED}, "
    "b AS (SELECT measure, min(value) AS lo, max(value) AS hi FROM cleaned_long GROUP BY 1) "
    "SELECT c.file_path, c.measure, CASE WHEN b.hi = b.lo THEN 0.0 ELSE (c.value - b.lo) / (b.hi - b.lo) END "
    "AS scaled FROM cleaned_long c JOIN sel s ON c.measure = s.measure JOIN b ON c.measure = b.measure")

_OBS_LONG = " UNION ALL ".join(
    f"SELECT obs_id, {LABEL}, '{c}' AS measure, {c} AS value FROM obs_rows" for c in MEASURES)

OBSERVATION_FEATURE_SELECTION_SQL = (
    f"WITH {LATEST_CTE}, obs_rows AS (SELECT * FROM latest WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in REQUIRED_OUTCOMES) + f"), obs_long AS ({_OBS_LONG}), "
    "fit AS (SELECT measure, avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END) AS null_share, "
    "median(value) AS med FROM obs_long GROUP BY 1), "
    f"filled AS (SELECT o.measure, coalesce(o.value, f.med) AS value, o.{LABEL} FROM obs_long o "
    f"JOIN fit f ON o.measure = f.measure WHERE f.null_share <= {DROP_ABOVE}), "
    f"corr AS (SELECT measure, regr_count({LABEL}, value) AS n, regr_sxx({LABEL}, value) AS sxx, "
    f"regr_syy({LABEL}, value) AS syy, regr_sxy({LABEL}, value) AS sxy FROM filled GROUP BY 1) "
    f"SELECT f.measure, f.null_share, CASE WHEN f.null_share > {DROP_ABOVE} THEN 'drop' ELSE 'fill' END AS action, "
    "CASE WHEN c.n < 2 OR c.sxx <= 0 OR c.syy <= 0 THEN NULL ELSE c.sxy / sqrt(c.sxx * c.syy) END AS r, "
    f"coalesce(abs(CASE WHEN c.n < 2 OR c.sxx <= 0 OR c.syy <= 0 THEN NULL ELSE c.sxy / sqrt(c.sxx * c.syy) END) "
    f"> {OBS_THRESHOLD} AND f.measure NOT IN ('sirs', 'qsofa'), false) AS selected "
    "FROM fit f LEFT JOIN corr c ON f.measure = c.measure")
