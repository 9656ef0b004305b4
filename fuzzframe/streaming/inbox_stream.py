"""Incremental ingest of incoming CSV lines.

Lines may arrive in any order and split: a data line can come before its
file's header.  Each micro-batch

1. lands its new lines (lines already landed by an earlier batch are skipped),
2. parses the new data lines whose header is known by now, plus the earlier
   landed data lines whose header arrives in this batch,
3. appends good rows to the observation table and bad lines to the quarantine.

Every line is therefore parsed exactly once, as soon as both it and its header
have arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuzzframe.sources import csv_lines as inbox
from fuzzframe.streaming.common import read_batches, run_available, write_batch

LINE_SCHEMA = "file_path string, line_no int, line string"


class InboxIngest:
    """``foreachBatch`` handler writing under ``target``: landing, observations, quarantine."""

    def __init__(self, target: str, patient_files: DataFrame):
        self.landing = f"{target}/landing"
        self.observations = f"{target}/observations"
        self.quarantine = f"{target}/quarantine"
        self.patient_files = patient_files

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        incoming = batch.select("file_path", "line_no", "line").dropDuplicates(["file_path", "line_no"])
        earlier = read_batches(spark, self.landing, LINE_SCHEMA, before=batch_id)
        new = incoming.join(earlier.select("file_path", "line_no"), ["file_path", "line_no"], "left_anti")
        write_batch(new, self.landing, batch_id)
        new = read_batches(spark, self.landing, LINE_SCHEMA, upto=batch_id).where(F.col("batch_id") == batch_id)
        known = read_batches(spark, self.landing, LINE_SCHEMA, upto=batch_id)
        headers_known, _ = inbox.split_lines(known)
        headers_new, data_new = inbox.split_lines(new)
        _, data_waiting = inbox.split_lines(earlier)
        ready = (data_new.join(headers_known, "file_path", "inner")
                 .unionByName(data_waiting.join(headers_new, "file_path", "inner")))
        ready = ready.join(self.patient_files.select("file_path", "patient_id"), "file_path", "left")
        parsed = inbox.bind_cells(ready)
        write_batch(inbox.typed_rows(parsed), self.observations, batch_id)
        write_batch(inbox.quarantine(parsed), self.quarantine, batch_id)


def start_inbox_stream(spark: SparkSession, source: str, patient_files: DataFrame, target: str,
                       max_files: int | None = None):
    """Run the ingest over all lines available at ``source`` (Parquet files of raw lines) and stop."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    lines = reader.parquet(source)
    return run_available(lines, InboxIngest(target, patient_files), f"{target}/_checkpoint")


def observation_table(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.option("basePath", f"{target}/observations").parquet(f"{target}/observations").drop("batch_id")


def quarantine_table(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.option("basePath", f"{target}/quarantine").parquet(f"{target}/quarantine").drop("batch_id")
