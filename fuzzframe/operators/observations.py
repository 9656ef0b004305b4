"""Observation-level preparation: current versions and entity means.

Observations can be delivered more than once (a re-delivery has a later
``loaded_at``) and can be loaded twice (exact copies).  ``latest_observations``
keeps the current version of every ``obs_id``; ``entity_means`` reduces the
current versions to one row per manifest file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuzzframe.functions.columns import nan_to_null
from fuzzframe.schema import LABEL, MEASURES, NUMERIC_COLUMNS
from fuzzframe.session import deal_rows
from fuzzframe.sources.tables import class_from_path


def latest_observations(chart_rows: DataFrame, numeric: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """One row per ``obs_id``: the row with the greatest ``loaded_at``, NaN turned into NULL.

    ``n_deliveries`` counts the distinct ``loaded_at`` values of the ``obs_id``.
    ``chart_rows`` should be a stored table, whose rows are cheap to count.
    One hash exchange on ``obs_id`` and one sort inside each partition; both
    window specifications share them.  ``obs_id`` is a near-unique key, so a
    hot patient with many rows does not skew this shuffle.
    """
    by_obs = Window.partitionBy("obs_id")
    newest_first = by_obs.orderBy(F.col("loaded_at").desc())
    other = [c for c in chart_rows.columns if c not in numeric]
    ranked = deal_rows(chart_rows, chart_rows.count(), "obs_id").select(
        *other,
        *[nan_to_null(c).alias(c) for c in numeric],
        F.row_number().over(newest_first).alias("_rn"),
        F.size(F.collect_set("loaded_at").over(by_obs)).cast("bigint").alias("n_deliveries"),
    )
    return ranked.where(F.col("_rn") == 1).drop("_rn")


def file_means(latest: DataFrame, measures: Sequence[str] = MEASURES, label: str = LABEL) -> DataFrame:
    """Per ``file_path``: row count, mean of every measure, and the share of positive labels.

    Partial aggregation runs before the shuffle, so a file holding a third of
    all rows costs one partial row per input partition, not a hot task.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.avg(c).alias(c) for c in measures]
    aggs.append(F.avg(label).alias("_label_mean"))
    return latest.groupBy("file_path").agg(*aggs)


def entity_means(latest: DataFrame, manifest: DataFrame, measures: Sequence[str] = MEASURES,
                 label: str = LABEL) -> DataFrame:
    """One row per manifest file with the null-skipping mean of every measure.

    Observations whose ``file_path`` is not in the manifest are left out; a
    manifest file without observations gets an all-null row with ``n_rows`` 0.
    ``class_name`` comes from the folder in the path.  The label is the mean
    label rounded half to even.
    """
    means = file_means(latest, measures, label)
    files = manifest.select("file_path", "patient_id")
    joined = files.join(means, "file_path", "left")
    return joined.select(
        "file_path", "patient_id",
        class_from_path("file_path").alias("class_name"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        *[F.col(c).cast("double").alias(c) for c in measures],
        F.bround(F.col("_label_mean")).cast("int").alias(label),
    )


def label_share(latest: DataFrame, label: str = LABEL) -> DataFrame:
    """Per ``file_path``: the mean of the non-null labels (share of positive rows)."""
    return latest.groupBy("file_path").agg(F.avg(label).alias("positive_share"))
