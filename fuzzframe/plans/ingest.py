"""Jobs over the raw export: current observations, the entity table and manifest checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuzzframe.operators.manifest import class_manifest, empty_files, orphan_files
from fuzzframe.operators.observations import label_share
from fuzzframe.plans.workspace import ENTITY_CTE, LATEST_CTE, Workspace
from fuzzframe.schema import LABEL, NUMERIC_COLUMNS, OBSERVATION_KEYS


def chart_rows_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return the current version of every observation, with its delivery count."""
    ws = Workspace(spark, base_dir)
    return ws.latest.select(*OBSERVATION_KEYS, *NUMERIC_COLUMNS, "n_deliveries")


def entity_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return one row of measure means per manifest file."""
    return Workspace(spark, base_dir).entities


def class_file_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every manifest file with the class of its folder and whether the cohort field agrees."""
    return class_manifest(Workspace(spark, base_dir).table("patient_files"))


def orphan_chart_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observation files that the manifest does not list (for example files renamed later)."""
    ws = Workspace(spark, base_dir)
    return orphan_files(ws.latest_plan, ws.table("patient_files"))


def empty_patient_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manifest files with no observation rows and no CSV data lines."""
    ws = Workspace(spark, base_dir)
    return empty_files(ws.table("patient_files"), ws.table("chart_rows"), ws.table("csv_lines"))


def class_file_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files per class folder and how many of them are empty."""
    ws = Workspace(spark, base_dir)
    manifest = class_manifest(ws.table("patient_files"))
    empty = empty_files(ws.table("patient_files"), ws.table("chart_rows"), ws.table("csv_lines")) \
        .select("file_path", F.lit(1).alias("_empty"))
    return (manifest.join(empty, "file_path", "left")
            .groupBy("class_name")
            .agg(F.count(F.lit(1)).alias("n_files"), F.count("_empty").alias("n_empty")))


def label_folder_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entities whose rounded label is missing or disagrees with the class folder of their file."""
    ws = Workspace(spark, base_dir)
    ent = ws.entities
    expected = F.when(F.col("class_name") == "sepsis", 1).when(F.col("class_name") == "no_sepsis", 0)
    flagged = ent.select("file_path", "class_name", expected.cast("int").alias("expected"), LABEL) \
        .where(F.col(LABEL).isNull() | ~F.col(LABEL).eqNullSafe(F.col("expected")))
    share = label_share(ws.latest_plan)
    return flagged.join(share, "file_path", "left").select(
        "file_path", "class_name", "expected", F.col(LABEL).alias(LABEL), "positive_share")


# Reference SQL (DuckDB dialect) stating what each job returns.

CHART_ROWS_LATEST_SQL = (
    f"WITH {LATEST_CTE} SELECT {', '.join(OBSERVATION_KEYS + NUMERIC_COLUMNS)}, n_deliveries FROM latest")

ENTITY_MEANS_SQL = f"WITH {ENTITY_CTE} SELECT * FROM entity_means"

CLASS_FILE_MANIFEST_SQL = (
    "SELECT file_path, patient_id, regexp_extract(file_path, '([^/]*)/[^/]*$', 1) AS class_name, "
    "lower(trim(cohort)) AS cohort_clean, "
    "lower(trim(cohort)) = regexp_extract(file_path, '([^/]*)/[^/]*$', 1) AS cohort_agrees FROM patient_files")

ORPHAN_CHART_FILES_SQL = (
    f"WITH {LATEST_CTE} SELECT file_path, min(patient_id) AS patient_id, CAST(count(*) AS BIGINT) AS n_rows, "
    "min(chart_time) AS first_chart_time, max(chart_time) AS last_chart_time FROM latest "
    "WHERE file_path NOT IN (SELECT file_path FROM patient_files) GROUP BY file_path")

EMPTY_PATIENT_FILES_SQL = (
    "SELECT file_path, patient_id, size_bytes FROM patient_files p "
    "WHERE NOT EXISTS (SELECT 1 FROM chart_rows c WHERE c.file_path = p.file_path) "
    "AND NOT EXISTS (SELECT 1 FROM csv_lines l WHERE l.file_path = p.file_path AND l.line_no > 0)")

CLASS_FILE_COUNTS_SQL = (
    f"WITH empty AS ({EMPTY_PATIENT_FILES_SQL}) "
    "SELECT regexp_extract(p.file_path, '([^/]*)/[^/]*$', 1) AS class_name, CAST(count(*) AS BIGINT) AS n_files, "
    "CAST(count(e.file_path) AS BIGINT) AS n_empty FROM patient_files p "
    "LEFT JOIN empty e ON p.file_path = e.file_path GROUP BY 1")

LABEL_FOLDER_CONSISTENCY_SQL = (
    f"WITH {ENTITY_CTE}, share AS (SELECT file_path, avg({LABEL}) AS positive_share FROM latest GROUP BY 1), "
    "flagged AS (SELECT file_path, class_name, CAST(CASE WHEN class_name = 'sepsis' THEN 1 "
    f"WHEN class_name = 'no_sepsis' THEN 0 END AS INTEGER) AS expected, {LABEL} FROM entity_means) "
    f"SELECT f.file_path, f.class_name, f.expected, f.{LABEL}, s.positive_share FROM flagged f "
    f"LEFT JOIN share s ON f.file_path = s.file_path WHERE f.{LABEL} IS NULL OR f.{LABEL} IS DISTINCT FROM f.expected")
