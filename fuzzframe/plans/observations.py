"""Jobs that follow single observations over time: gaps, faults, late loads, early warning and monthly drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuzzframe.functions.columns import hours_between
from fuzzframe.operators import mamdani
from fuzzframe.operators.carry_forward import ROWS_PER_RANGE, carry_forward
from fuzzframe.operators.trailing_windows import trailing_stats
from fuzzframe.plans import rules
from fuzzframe.plans.workspace import ENTITY_CTE, LATEST_CTE, Workspace
from fuzzframe.schema import LABEL, LABS, MEASURES, OTHER_INPUTS, OUTCOMES, SUGENO_OBS_INPUTS, VITALS
from fuzzframe.session import materialize

INPUTS = [*VITALS, *LABS, *OTHER_INPUTS]
LATE_HOURS = 24
MAX_CELSIUS = 60
WINDOW_HOURS = 24
WARNING_HOURS = 12


def carried_forward_observations(spark: SparkSession, base_dir: str, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Write and return the current observations with each gap filled by the file's last known value.

    Rows are ordered by the time of charting, not by their place in the file.  The label and the
    side outcomes stay as they are.
    """
    ws = Workspace(spark, base_dir)
    rows = materialize(ws.latest_plan.select("obs_id", "file_path", "chart_time", "row_no", *INPUTS, *OUTCOMES, LABEL), "observations")
    filled = carry_forward(rows, "file_path", "chart_time", ["row_no", "obs_id"], INPUTS, rows_per_range)
    return materialize(filled.drop("row_no"), "carried_forward_observations")


def alert_lead_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file: the onset of sepsis, the first alert of rule base obs_1, and by how many hours the alert comes first."""
    scored, _, bases = rules.scored_observations(Workspace(spark, base_dir), [rules.OBS_BASE], keys=["file_path", "chart_time"])
    predicted = mamdani.scores_long(scored, ["file_path", "chart_time", LABEL], bases)
    sepsis, alert = F.col(LABEL) == 1, F.col("predicted") == 1
    times = predicted.groupBy("file_path").agg(
        F.min(F.when(sepsis, F.col("chart_time"))).alias("onset_time"), F.min(F.when(alert, F.col("chart_time"))).alias("alert_time"),
        F.count(F.lit(1)).alias("n_rows"), F.count_if(alert).alias("n_alerts"))
    return times.select("file_path", "onset_time", "alert_time", hours_between("alert_time", "onset_time").alias("lead_hours"), "n_rows", "n_alerts")


def late_arrival_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file and month of charting: how many observations were first loaded more than a day later."""
    first = Workspace(spark, base_dir).table("chart_rows").groupBy("obs_id").agg(
        F.min(F.struct("loaded_at", "file_path", "chart_time")).alias("first")).select("first.*")
    late = F.col("loaded_at") > F.col("chart_time") + F.expr(f"INTERVAL '{LATE_HOURS}' HOUR")
    months = first.groupBy("file_path", F.trunc(F.col("chart_time").cast("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(late).alias("n_late"))
    return months.withColumn("late_share", F.col("n_late") / F.col("n"))


def entity_measure_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per measure and month of export: mean and null share of the entities, and their change since the last month with any."""
    ws = Workspace(spark, base_dir)
    exported = ws.table("patient_files").select("file_path", F.trunc(F.col("exported_at").cast("date"), "month").alias("month"))
    monthly = ws.entities.join(exported, "file_path").groupBy("month").agg(
        F.count(F.lit(1)).alias("n"), *[F.struct(F.avg(c).alias("mean"), F.count(c).alias("known")).alias(c) for c in MEASURES])
    cells = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c)["mean"].alias("mean"),
                               (1 - F.col(c)["known"] / F.col("n")).alias("null_share")) for c in MEASURES])
    before = Window.partitionBy("measure").orderBy("month")
    return monthly.select("month", "n", F.inline(cells)).select(
        "measure", "month", "n", "mean", "null_share",
        *[F.round(F.col(c) - F.lag(c).over(before), 9).alias(f"{c}_shift") for c in ("mean", "null_share")])


def repaired_measures() -> dict[str, Column]:
    """Temperatures charted in Fahrenheit turned into Celsius, and values that no sensor can mean turned into null."""
    temp, heart_rate, spo2 = F.col("temp"), F.col("heart_rate"), F.col("spo2")
    return {"temp": F.when(temp > MAX_CELSIUS, (temp - 32) * 5 / 9).otherwise(temp),
            "heart_rate": F.when(~heart_rate.isin(0.0, 300.0), heart_rate),
            "spo2": F.when(spo2 <= 100, spo2)}


def charting_fault_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the current observations with charting faults repaired; return how far the repair moves each file's means.

    The written table keeps the values as charted in ``charted_`` columns.
    """
    repaired = repaired_measures()
    latest = Workspace(spark, base_dir).latest_plan
    rows = materialize(latest.select("*", *[F.col(c).alias(f"charted_{c}") for c in repaired]).withColumns(repaired), "repaired_observations")
    per_file = rows.groupBy("file_path").agg(*[F.struct(
        F.lit(c).alias("measure"),
        F.count_if(F.col(f"charted_{c}").isNotNull() & ~F.col(c).eqNullSafe(F.col(f"charted_{c}"))).alias("n_faults"),
        F.avg(f"charted_{c}").alias("mean_before"), F.avg(c).alias("mean_after")).alias(f"moved_{c}") for c in repaired])
    return per_file.select("file_path", F.inline(F.array(*[f"moved_{c}" for c in repaired]))).where(F.col("n_faults") > 0)


def early_warning_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return training rows for early warning: what was measured in the day before each observation.

    Rows end at the file's onset of sepsis.  ``label`` tells whether the onset comes within twelve hours; it is null if
    the file ends before that is known.
    """
    columns = ["obs_id", "file_path", "chart_time", LABEL, *SUGENO_OBS_INPUTS]
    rows = materialize(Workspace(spark, base_dir).latest_plan.select(*columns), "observations")
    stays = rows.groupBy("file_path").agg(F.min(F.when(F.col(LABEL) == 1, F.col("chart_time"))).alias("onset"),
                                          F.max("chart_time").alias("last_time"))
    soon = F.col("chart_time") + F.expr(f"INTERVAL '{WARNING_HOURS}' HOUR")
    label = F.when(F.col("onset") <= soon, 1).when(F.col("last_time") >= soon, 0)
    # Windows only look back, so rows from the onset on can go first.
    before_onset = materialize(rows.join(stays, "file_path").where(F.col("onset").isNull() | (F.col("chart_time") < F.col("onset"))).select(
        "obs_id", "file_path", "chart_time", *SUGENO_OBS_INPUTS, label.alias("label")), "observations_before_onset")
    windows = trailing_stats(before_onset, "file_path", "chart_time", SUGENO_OBS_INPUTS, WINDOW_HOURS)
    stats = [f"{c}_{name}" for c in SUGENO_OBS_INPUTS for name in ("mean", "min", "max")]
    return materialize(windows.select("obs_id", "file_path", "chart_time", "n_window", *stats, "label"), "early_warning_windows")


# Reference SQL (DuckDB dialect) stating what each job returns.

_LAST = ("last_value({c} IGNORE NULLS) OVER (PARTITION BY file_path ORDER BY chart_time, row_no, obs_id "
         "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")

CARRIED_FORWARD_OBSERVATIONS_SQL = (
    f"WITH {LATEST_CTE} SELECT obs_id, file_path, chart_time, " + ", ".join(f"{_LAST.format(c=c)} AS {c}" for c in INPUTS)
    + f", sirs, qsofa, {LABEL}, CAST(" + " + ".join(f"CAST({c} IS NULL AND {_LAST.format(c=c)} IS NOT NULL AS INTEGER)" for c in INPUTS)
    + " AS INTEGER) AS n_filled FROM latest")

ALERT_LEAD_TIME_SQL = (
    rules.OBSERVATIONS_SCORED_SQL + ", s AS (SELECT l.file_path, l.chart_time, l." + LABEL + " = 1 AS sepsis, s.score >= 0.5 AS alert "
    f"FROM scored s JOIN latest l ON s.obs_id = l.obs_id WHERE s.rule_base = '{rules.OBS_BASE}'), "
    "t AS (SELECT file_path, min(chart_time) FILTER (WHERE sepsis) AS onset_time, min(chart_time) FILTER (WHERE alert) AS alert_time, "
    "count(*) AS n_rows, count(*) FILTER (WHERE alert) AS n_alerts FROM s GROUP BY 1) SELECT file_path, onset_time, alert_time, "
    "(epoch_us(onset_time) - epoch_us(alert_time)) / 3.6e9 AS lead_hours, n_rows, n_alerts FROM t")

LATE_ARRIVAL_PROFILE_SQL = (
    "WITH first AS (SELECT obs_id, min(loaded_at) AS loaded_at, arg_min(file_path, loaded_at) AS file_path, "
    "arg_min(chart_time, loaded_at) AS chart_time FROM chart_rows GROUP BY 1) "
    "SELECT file_path, CAST(date_trunc('month', chart_time) AS DATE) AS month, count(*) AS n, "
    f"count(*) FILTER (WHERE loaded_at > chart_time + INTERVAL {LATE_HOURS} HOUR) AS n_late, n_late / n AS late_share FROM first GROUP BY 1, 2")

ENTITY_MEASURE_DRIFT_SQL = (
    f"WITH {ENTITY_CTE}, m AS (SELECT e.*, CAST(date_trunc('month', p.exported_at) AS DATE) AS month FROM entity_means e "
    "JOIN patient_files p ON e.file_path = p.file_path), cells AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS measure, month, count(*) AS n, avg({c}) AS mean, 1 - count({c}) / count(*) AS null_share FROM m GROUP BY month"
        for c in MEASURES) + ") SELECT *, round(mean - lag(mean) OVER w, 9) AS mean_shift, "
    "round(null_share - lag(null_share) OVER w, 9) AS null_share_shift FROM cells WINDOW w AS (PARTITION BY measure ORDER BY month)")

CHARTING_FAULT_REPAIR_SQL = (
    f"WITH {LATEST_CTE}, v AS (SELECT file_path, 'temp' AS measure, temp AS x, temp > {MAX_CELSIUS} AS fault, (temp - 32) * 5 / 9 AS y FROM latest "
    "UNION ALL SELECT file_path, 'heart_rate', heart_rate, heart_rate IN (0, 300), NULL FROM latest "
    "UNION ALL SELECT file_path, 'spo2', spo2, spo2 > 100, NULL FROM latest) "
    "SELECT file_path, measure, count(*) FILTER (WHERE fault) AS n_faults, avg(x) AS mean_before, "
    "avg(CASE WHEN fault THEN y ELSE x END) AS mean_after FROM v GROUP BY 1, 2 HAVING n_faults > 0")

EARLY_WARNING_WINDOWS_SQL = (
    f"WITH {LATEST_CTE}, stays AS (SELECT file_path, min(chart_time) FILTER (WHERE {LABEL} = 1) AS onset, max(chart_time) AS last_time "
    "FROM latest GROUP BY 1), w AS (SELECT obs_id, file_path, chart_time, count(*) OVER day AS n_window, "
    + ", ".join(f"{f}({c}) OVER day AS {c}_{name}" for c in SUGENO_OBS_INPUTS for name, f in (("mean", "avg"), ("min", "min"), ("max", "max")))
    + " FROM latest WINDOW day AS (PARTITION BY file_path ORDER BY chart_time RANGE BETWEEN "
    f"INTERVAL '{WINDOW_HOURS * 3600 - 1}.999999' SECOND PRECEDING AND CURRENT ROW)) SELECT w.*, "
    f"CASE WHEN onset <= chart_time + INTERVAL {WARNING_HOURS} HOUR THEN 1 WHEN last_time >= chart_time + INTERVAL {WARNING_HOURS} HOUR THEN 0 END AS label "
    "FROM w JOIN stays USING (file_path) WHERE onset IS NULL OR chart_time < onset")
