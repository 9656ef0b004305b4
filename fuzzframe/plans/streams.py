"""Streaming jobs run over the export's tables until all available input is processed.

``target`` is the folder that holds a job's tables and progress.  Pass the same
one again to go on where the last run stopped; without it, a run starts afresh.
``max_files`` limits the input files of one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fuzzframe.plans.workspace import Workspace
from fuzzframe.session import run_folder
from fuzzframe.sources import csv_lines as inbox
from fuzzframe.streaming import entity_stream, inbox_stream


def csv_inbox_stream_ingest(spark: SparkSession, base_dir: str, target: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Stream the raw CSV lines into the observation table; the result is the table after the stream."""
    ws = Workspace(spark, base_dir)
    target = target or run_folder(spark, "csv_inbox_stream_ingest")
    inbox_stream.start_inbox_stream(spark, f"{base_dir}/csv_lines*.parquet", ws.table("patient_files"), target,
                                    max_files=max_files)
    cols = ["file_path", "line_no", "patient_id", "class_name", *inbox.INBOX_COLUMNS]
    return inbox_stream.observation_table(spark, target).select(*cols)


def entity_means_stream(spark: SparkSession, base_dir: str, target: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Stream the observations into incrementally maintained entity means; the result is the final table."""
    ws = Workspace(spark, base_dir)
    chart = ws.table("chart_rows")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in chart.schema.fields)
    target = target or run_folder(spark, "entity_means_stream")
    entity_stream.start_entity_stream(spark, f"{base_dir}/chart_rows*.parquet", schema, target, max_files)
    return entity_stream.entity_table(spark, target, ws.table("patient_files"))
