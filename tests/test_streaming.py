"""Streaming jobs: any batch split and order, stops and restarts, equal the batch jobs."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from fuzzframe.plans import inbox as inbox_jobs
from fuzzframe.plans import streams
from fuzzframe.plans.workspace import Workspace
from fuzzframe.sources import csv_lines as inbox
from fuzzframe.streaming import inbox_stream
from tests.conftest import assert_same_rows


def _split_into_files(df, folder, parts, seed):
    """Write ``df`` as ``parts`` Parquet files, each a random slice, named so they are read in that order."""
    sliced = df.withColumn("_part", F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(parts)))
    for i in range(parts):
        sliced.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    return [f"{folder}/part-{i:03d}" for i in range(parts)]


def test_inbox_stream_equals_batch_ingest_after_restart(spark, small_dir):
    ws = Workspace(spark, small_dir)
    lines = ws.table("csv_lines")
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = _split_into_files(lines, f"{staging}/all", 5, 7)
    source = f"{staging}/source"
    target = f"{staging}/target"
    # First run sees three slices (headers may be missing for some data lines), then the job stops.
    for p in parts[:3]:
        spark.read.parquet(p).write.mode("append").parquet(source)
    inbox_stream.start_inbox_stream(spark, source, ws.table("patient_files"), target, max_files=1)
    # The rest arrives; a restart from the saved progress continues.
    for p in parts[3:]:
        spark.read.parquet(p).write.mode("append").parquet(source)
    inbox_stream.start_inbox_stream(spark, source, ws.table("patient_files"), target, max_files=1)
    cols = ["file_path", "line_no", "patient_id", "class_name", *inbox.INBOX_COLUMNS]
    streamed = inbox_stream.observation_table(spark, target).select(*cols)
    assert streamed.count() == streamed.select("file_path", "line_no").distinct().count()
    expected = inbox_jobs.csv_inbox_ingest(spark, small_dir).toPandas()
    assert_same_rows(streamed, expected, ["file_path", "line_no"])
    bad = inbox_stream.quarantine_table(spark, target)
    assert bad.count() == inbox_jobs.csv_quarantine_report(spark, small_dir).count()


def test_entity_stream_resumes_and_follows_rows_that_move_to_another_file(spark, small_dir):
    chart = Workspace(spark, small_dir).table("chart_rows")
    files = [r["file_path"] for r in chart.groupBy("file_path").count().orderBy("count", "file_path").limit(2).collect()]
    # Made up for the test: the whole of one short file is delivered again under the name of another.
    moved = chart.where(F.col("file_path") == files[0]).withColumns({
        "file_path": F.lit(files[1]), "loaded_at": F.col("loaded_at") + F.expr("INTERVAL 900 DAYS")})
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = _split_into_files(chart, f"{staging}/all", 3, 11)
    base, target = f"{staging}/export", f"{staging}/target"
    Workspace(spark, small_dir).table("patient_files").write.parquet(f"{base}/patient_files.parquet")
    for p in parts[:2]:
        spark.read.parquet(p).write.mode("append").parquet(f"{base}/chart_rows.parquet")
    streams.entity_means_stream(spark, base, target, max_files=1)
    for df in (spark.read.parquet(parts[2]), moved.coalesce(1)):
        df.write.mode("append").parquet(f"{base}/chart_rows.parquet")
    streamed = streams.entity_means_stream(spark, base, target, max_files=1)
    expected = Workspace(spark, base).entities.toPandas()
    assert expected.set_index("file_path").loc[files[0], "n_rows"] == 0
    assert_same_rows(streamed, expected, ["file_path"], tol=1e-9)
