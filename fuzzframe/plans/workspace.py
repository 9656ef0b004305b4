"""Shared, lazily built stages of the entity and observation workflows.

A ``Workspace`` builds each derived stage on first use: current observations, the
entity table or some of its columns, the fitted repair policy and the repaired table.  Stages that feed a
fit and then a transform are written under the shared folder and read back,
so the second pass neither recomputes the upstream shuffles nor depends on
executors that may be gone.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fuzzframe.operators.cleaning import RepairModel, drop_null_rows, fit_medians, fit_repair, impute
from fuzzframe.operators.observations import entity_means, latest_observations
from fuzzframe.schema import LABEL, MEASURES, REQUIRED_OUTCOMES
from fuzzframe.session import materialize
from fuzzframe.sources.tables import read_table

ENTITY_KEYS = ["file_path", "patient_id", "class_name", "n_rows"]


class Workspace:
    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._model_tables: dict[tuple[str, ...], DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def latest_plan(self) -> DataFrame:
        """Current version of every observation (lazy)."""
        return latest_observations(self.table("chart_rows"))

    @cached_property
    def latest(self) -> DataFrame:
        """Current observations, written once and read back."""
        return materialize(self.latest_plan, "chart_rows_latest")

    @cached_property
    def entity_plan(self) -> DataFrame:
        """The entity table, one row per manifest file (lazy): a job that reads it once scans and averages only what it selects."""
        return entity_means(self.latest_plan, self.table("patient_files"))

    @cached_property
    def entities(self) -> DataFrame:
        """The whole entity table, written once and read back."""
        return materialize(self.entity_plan, "entity_means")

    def entity_columns(self, columns: Sequence[str]) -> DataFrame:
        """These columns of the entity table, written and read back, for jobs that pass over a few columns more than once."""
        return materialize(self.entity_plan.select(*columns), "entity_columns")

    def entities_of(self, files: DataFrame, measures: Sequence[str]) -> DataFrame:
        """The entity rows of some manifest ``files``, averaged from the observations of these files alone."""
        rows = self.latest_plan.join(files.select("file_path"), "file_path", "left_semi")
        return materialize(entity_means(rows, files, measures), "entities_of_files")

    def prepared_entities(self, inputs: Sequence[str]) -> DataFrame:
        """Entities with sirs, qsofa and the label present, whose null inputs become the exact column median."""
        rows = drop_null_rows(self.entity_columns(["file_path", *REQUIRED_OUTCOMES, *inputs]), REQUIRED_OUTCOMES)
        return impute(rows, fit_medians(rows, inputs))

    @cached_property
    def outcome_observations(self) -> DataFrame:
        """Current observations with sirs, qsofa and the label present."""
        return drop_null_rows(self.latest, REQUIRED_OUTCOMES)

    def prepared_observations(self, inputs: Sequence[str], required: Sequence[str] = REQUIRED_OUTCOMES,
                              keys: Sequence[str] = ()) -> DataFrame:
        """Current observations that have every ``required`` column; null inputs become the exact column median.

        Only ``obs_id``, the other ``keys`` and these columns are written for the two passes.
        """
        columns = dict.fromkeys(["obs_id", *keys, *required, *inputs])
        rows = materialize(drop_null_rows(self.latest_plan.select(*columns), required), "observation_inputs")
        return impute(rows, fit_medians(rows, inputs))

    @cached_property
    def repair(self) -> RepairModel:
        """Drop measures more than 40% null; fill the rest with exact medians."""
        return fit_repair(self.entities, MEASURES)

    @cached_property
    def cleaned(self) -> DataFrame:
        """The repaired entity table in wide form."""
        return self.repair.transform(self.entities)

    def model_table(self, inputs: Sequence[str]) -> DataFrame:
        """Every entity's path, label and model inputs; null inputs become the exact column median.

        A model names its inputs, so they stay whatever their null share.
        """
        key = tuple(inputs)
        if key not in self._model_tables:
            rows = self.entity_columns(["file_path", LABEL, *inputs])
            self._model_tables[key] = impute(rows, fit_medians(rows, inputs))
        return self._model_tables[key]


# Reference SQL (DuckDB dialect) for the shared stages, used by the tests to
# check the Spark jobs against an independent engine.  Tables are views named
# after the export's tables.

def _nan_free(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


LATEST_CTE = (
    "latest AS (SELECT * EXCLUDE (_rn) FROM (SELECT obs_id, patient_id, file_path, row_no, chart_time, loaded_at, "
    + ", ".join(_nan_free(c) for c in MEASURES + [LABEL])
    + ", row_number() OVER (PARTITION BY obs_id ORDER BY loaded_at DESC) AS _rn"
    + ", CAST(count(DISTINCT loaded_at) OVER (PARTITION BY obs_id) AS BIGINT) AS n_deliveries"
    + " FROM chart_rows) WHERE _rn = 1)"
)

ENTITY_CTE = (
    LATEST_CTE
    + ", file_means AS (SELECT file_path, count(*) AS n_rows, "
    + ", ".join(f"avg({c}) AS {c}" for c in MEASURES)
    + f", avg({LABEL}) AS _label_mean FROM latest GROUP BY file_path)"
    + ", entity_means AS (SELECT p.file_path, p.patient_id, "
    + "regexp_extract(p.file_path, '([^/]*)/[^/]*$', 1) AS class_name, "
    + "CAST(coalesce(m.n_rows, 0) AS BIGINT) AS n_rows, "
    + ", ".join(f"CAST(m.{c} AS DOUBLE) AS {c}" for c in MEASURES)
    + f", CAST(round_even(m._label_mean, 0) AS INTEGER) AS {LABEL}"
    + " FROM patient_files p LEFT JOIN file_means m ON p.file_path = m.file_path)"
    + f", outcome_entities AS (SELECT * FROM entity_means WHERE sirs IS NOT NULL AND qsofa IS NOT NULL"
    + f" AND {LABEL} IS NOT NULL)"
)


def prepared_cte(source: str, name: str, inputs: list[str]) -> str:
    """``name``: rows of ``source`` with null inputs replaced by the exact column median."""
    med = ", ".join(f"median({c}) AS {c}" for c in inputs)
    fills = ", ".join(f"coalesce(s.{c}, md.{c}) AS {c}" for c in inputs)
    return (f"{name}_medians AS (SELECT {med} FROM {source}), "
            f"{name} AS (SELECT s.* REPLACE ({fills}) FROM {source} s, {name}_medians md)")


def cleaned_cte(keep: Sequence[str] = ()) -> str:
    """``cleaned_long``: repaired entity measures in long form (drop above 0.4 null, median fill).

    Measures in ``keep`` (declared model inputs) are filled and kept whatever their null share.
    """
    shares = " UNION ALL ".join(
        f"SELECT '{c}' AS measure, avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) AS share, "
        f"median({c}) AS med FROM entity_means" for c in MEASURES)
    values = " UNION ALL ".join(
        f"SELECT file_path, {LABEL}, '{c}' AS measure, {c} AS value FROM entity_means" for c in MEASURES)
    kept = (" OR f.measure IN (" + ", ".join(f"'{c}'" for c in keep) + ")") if keep else ""
    return (f"measure_fit AS ({shares}), raw_long AS ({values}), "
            "cleaned_long AS (SELECT r.file_path, r.measure, coalesce(r.value, f.med) AS value, "
            f"r.{LABEL} FROM raw_long r JOIN measure_fit f ON r.measure = f.measure WHERE f.share <= 0.4{kept})")
