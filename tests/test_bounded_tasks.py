"""The work and memory of one task don't grow with the table, nor with the longest file."""

from __future__ import annotations

import datetime
import re

from pyspark.sql import functions as F

from fuzzframe import session
from fuzzframe.operators.carry_forward import carry_forward
from fuzzframe.operators.observations import latest_observations
from fuzzframe.operators.trailing_windows import trailing_stats
from fuzzframe.plans.workspace import Workspace
from fuzzframe.streaming.entity_stream import observation_changes


def plan_of(df) -> str:
    return df._jdf.queryExecution().toString()


def test_trailing_windows_grow_row_by_row(spark):
    start = datetime.datetime(2020, 1, 1)
    rows = [(n, "a", start + datetime.timedelta(hours=5 * n // 3), None if n % 4 == 0 else float(n * 7 % 10)) for n in range(60)]
    got = trailing_stats(spark.createDataFrame(rows, "id int, file string, time timestamp, x double"), "file", "time", ["x"])
    for r in got.collect():
        near = [x for _, _, t, x in rows if r.time - datetime.timedelta(hours=24) < t <= r.time]
        known = [x for x in near if x is not None]
        assert r.n_window == len(near) and (r.x_min, r.x_max) == ((min(known), max(known)) if known else (None, None))
        assert (r.x_mean is None) if not known else abs(r.x_mean - sum(known) / len(known)) < 1e-9
    frames = re.findall(r"specifiedwindowframe\(RangeFrame, ([^,]*),", plan_of(got))
    assert frames and all(lower.startswith("unboundedpreceding") for lower in frames)


def test_current_observations_are_sorted_in_small_tasks(spark, small_dir, monkeypatch):
    chart = Workspace(spark, small_dir).table("chart_rows")
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    assert latest_observations(chart).rdd.getNumPartitions() >= chart.count() / 100


def test_long_files_are_filled_in_small_tasks(spark, monkeypatch):
    rows = spark.range(3000).select("id", F.lit("a").alias("file"), F.timestamp_seconds(F.col("id") * 600).alias("time"),
                                    F.when(F.col("id") % 50 == 0, F.col("id").cast("double")).alias("x"))
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    filled = carry_forward(rows, "file", "time", ["id"], ["x"], rows_per_range=100)
    sizes = filled.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in sizes) < 1000
    assert filled.where("x <> id - id % 50 or x is null").count() == 0


def test_fits_of_many_passes_use_all_cores(spark, monkeypatch):
    rows = session.materialize(spark.range(3000).coalesce(1), "few_bytes")
    assert session.over_all_cores(rows, 3000, "id").rdd.getNumPartitions() == rows.rdd.getNumPartitions() == 1
    monkeypatch.setattr(session, "MANY_ROWS", 1000)
    sizes = session.over_all_cores(rows, 3000, "id").groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == spark.sparkContext.defaultParallelism and max(r["count"] for r in sizes) < 1000


def test_streamed_versions_are_compared_without_python(spark, small_dir):
    assert not re.search("Pandas|Python", plan_of(observation_changes(Workspace(spark, small_dir).table("chart_rows"))))
