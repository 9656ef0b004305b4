"""Ingest of incoming CSV files from their raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fuzzframe.plans.workspace import Workspace
from fuzzframe.session import materialize, run_folder
from fuzzframe.sources import csv_lines as inbox


def ingest_inbox(ws: Workspace, target: str) -> tuple[str, str]:
    """Parse the raw lines once; append good rows to ``<target>/observations`` and bad ones to ``<target>/quarantine``.

    The parsed lines are written once under the shared folder, so the header
    join runs once for both outputs and a lost executor does not repeat it.
    """
    parsed = materialize(inbox.parse_inbox(ws.table("csv_lines"), ws.table("patient_files")), "csv_inbox_parsed")
    obs_path, bad_path = f"{target}/observations", f"{target}/quarantine"
    inbox.typed_rows(parsed).write.mode("append").parquet(obs_path)
    inbox.quarantine(parsed).write.mode("append").parquet(bad_path)
    return obs_path, bad_path


def csv_inbox_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed observation rows of the incoming CSV files, as appended to the observation table."""
    ws = Workspace(spark, base_dir)
    obs_path, _ = ingest_inbox(ws, run_folder(spark, "csv_inbox_ingest"))
    return spark.read.parquet(obs_path)


def csv_quarantine_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The bad lines of incoming CSV files with the reason each failed."""
    parsed = inbox.parse_inbox(Workspace(spark, base_dir).table("csv_lines"))
    return inbox.quarantine(parsed)


# Reference SQL (DuckDB dialect) stating what each job returns.

_KNOWN = ", ".join(f"'{c}'" for c in inbox.INBOX_COLUMNS)
_PARSED = (
    "WITH lines AS (SELECT file_path, line_no, line, "
    "list_transform(string_split(rtrim(line, chr(13)), ','), lambda x: trim(x)) AS cells FROM csv_lines), "
    "hdr AS (SELECT file_path, cells AS header FROM lines WHERE line_no = 0), "
    "d AS (SELECT l.*, h.header FROM lines l LEFT JOIN hdr h ON l.file_path = h.file_path WHERE l.line_no > 0), "
    "chk AS (SELECT *, CASE WHEN header IS NULL THEN 'no_header' WHEN len(cells) <> len(header) THEN 'cell_count' "
    "WHEN list_bool_or(list_transform(range(1, len(header) + 1), lambda i: header[i] IN (" + _KNOWN + ") "
    "AND cells[i] <> '' AND lower(cells[i]) <> 'nan' AND NOT regexp_full_match(cells[i], "
    "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)'))) THEN 'not_numeric' END AS reason FROM d)")

CSV_QUARANTINE_REPORT_SQL = _PARSED + " SELECT file_path, line_no, line, reason FROM chk WHERE reason IS NOT NULL"


def _value(c: str) -> str:
    cell = f"CASE WHEN list_position(header, '{c}') > 0 THEN cells[list_position(header, '{c}')] END"
    return f"TRY_CAST(CASE WHEN ({cell}) <> '' AND lower({cell}) <> 'nan' THEN {cell} END AS DOUBLE) AS {c}"


CSV_INBOX_INGEST_SQL = (
    _PARSED + " SELECT c.file_path, c.line_no, p.patient_id, "
    "regexp_extract(c.file_path, '([^/]*)/[^/]*$', 1) AS class_name, "
    + ", ".join(_value(c) for c in inbox.INBOX_COLUMNS)
    + " FROM chk c LEFT JOIN patient_files p ON c.file_path = p.file_path WHERE c.reason IS NULL")
