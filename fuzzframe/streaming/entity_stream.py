"""Entity means maintained while observations stream in.

Observations arrive in any order, including late rows and re-deliveries that
replace an earlier version of an ``obs_id``, also under another file.  The stream
keeps the versions of every ``obs_id`` as the state of an aggregation.  A newer version gives two
changes: its own values are added to its file, those of the version that it replaces are taken from theirs.
Each micro-batch sums its changes per file and writes these sums, so it reads
only the state of the observations that it brings, never the earlier rows.  The entity table
is the sum of all updates, joined to the manifest so that files without observations keep an all-null row.

State is as large as the table, so it is kept on disk by RocksDB, whatever the session's state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuzzframe.schema import LABEL, MEASURES, NUMERIC_COLUMNS
from fuzzframe.sources.tables import class_from_path
from fuzzframe.streaming.common import run_available, write_batch

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def observation_changes(rows: DataFrame) -> DataFrame:
    """The stream of changes to the current observations: ``file_path``, ``change`` (1: added, -1: taken away) and the values ``measured``, NaN or null if missing."""
    values = F.array(*[F.col(c).cast("double") for c in NUMERIC_COLUMNS])
    # The time of the micro-batch tells its versions from those that came before.  Of two with the same loaded_at, the first to come counts.
    arrived = rows.select("obs_id", "loaded_at", (-F.unix_micros(F.current_timestamp())).alias("batch"), "file_path", values.alias("measured"))
    versions = arrived.groupBy("obs_id").agg(F.collect_set(F.struct("loaded_at", "batch", "file_path", "measured")).alias("versions"))
    earlier = F.filter("versions", lambda v: v["batch"] > F.array_min("versions.batch"))
    versions = versions.select(F.array_max("versions").alias("new"), F.array_max(earlier).alias("old"))
    newer = versions.where(F.col("old").isNull() | (F.col("new.loaded_at") > F.col("old.loaded_at")))
    changes = F.array(*[F.struct(F.col(f"{v}.file_path").alias("file_path"), F.lit(n).alias("change"), F.col(f"{v}.measured").alias("measured"))
                        for v, n in (("new", 1), ("old", -1))])
    return newer.select(F.inline(F.filter(changes, lambda c: (c["change"] == 1) | F.col("old").isNotNull())))


class FileSums:
    """``foreachBatch`` handler that writes the change of each file's row count, sums and value counts."""

    def __init__(self, target: str):
        self.updates = f"{target}/updates"

    def __call__(self, changes: DataFrame, batch_id: int) -> None:
        sums = [F.sum("change").alias("n_rows")]
        for i, c in enumerate(NUMERIC_COLUMNS):
            value = F.nanvl(F.col("measured")[i], F.lit(None).cast("double"))
            sums += [F.sum(value * F.col("change")).alias(f"sum__{c}"),
                     F.sum(F.when(value.isNotNull(), F.col("change"))).alias(f"n__{c}")]
        write_batch(changes.groupBy("file_path").agg(*sums), self.updates, batch_id)


def start_entity_stream(spark: SparkSession, source: str, row_schema: str, target: str,
                        max_files: int | None = None):
    """Run the update over all observation rows available at ``source`` and stop."""
    reader = spark.readStream.schema(row_schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    before = spark.conf.get(STATE_STORE_KEY)
    spark.conf.set(STATE_STORE_KEY, ROCKSDB)
    try:
        return run_available(observation_changes(reader.parquet(source)), FileSums(target), f"{target}/_checkpoint", "update")
    finally:
        spark.conf.set(STATE_STORE_KEY, before)


def entity_table(spark: SparkSession, target: str, manifest: DataFrame) -> DataFrame:
    """The sum of all updates of every file, in the entity table's layout."""
    updates = spark.read.option("basePath", f"{target}/updates").parquet(f"{target}/updates")
    means = [F.try_divide(F.sum(f"sum__{c}"), F.sum(f"n__{c}")).alias(c) for c in NUMERIC_COLUMNS]
    current = updates.groupBy("file_path").agg(F.sum("n_rows").alias("n_rows"), *means)
    joined = manifest.select("file_path", "patient_id").join(current, "file_path", "left")
    return joined.select(
        "file_path", "patient_id", class_from_path("file_path").alias("class_name"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        *MEASURES, F.bround(F.col(LABEL)).cast("int").alias(LABEL))
