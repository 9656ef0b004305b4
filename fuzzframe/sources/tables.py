"""Parquet tables of an ICU export: manifest, observations, raw lines, fuzzy presets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = ("patient_files", "chart_rows", "csv_lines", "fuzzy_terms", "fuzzy_rules")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def class_from_path(path_col: str | F.Column = "file_path") -> F.Column:
    """The folder segment just before the file name: the class of the file."""
    col = F.col(path_col) if isinstance(path_col, str) else path_col
    return F.regexp_extract(col, r"([^/]*)/[^/]*$", 1)
