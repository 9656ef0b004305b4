"""Spark session helpers and the shared work folder.

Jobs that write tables (the deduplicated observations, the entity table, CSV
exports, saved models, stream checkpoints) put them under the shared folder the
cluster names in ``spark.checkpoint.dir``.  The library reads that setting from
the session.  Only a local-mode session without it gets a scratch folder.

The tables stay until ``remove_run_tables`` is called, since results are read lazily.
"""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
ROWS_PER_TASK = 250_000
MANY_ROWS = 50_000
_made: list[str] = []
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(master: str = "local[*]", app: str = "fuzzframe",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        # Wide projections of many aliased columns make constraint inference
        # grow without bound; the filters it would infer are not needed here.
        .config("spark.sql.constraintPropagation.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required.  A local-mode session (one machine,
    where every task sees the same disk) without it gets a fresh scratch
    folder, recorded in the session so later jobs reuse it.
    """
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach")
        import tempfile

        value = tempfile.mkdtemp(prefix="run-")
        spark.conf.set(CHECKPOINT_KEY, value)
    return value.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    folder = f"{shared_dir(spark)}/fuzzframe/{job}/{uuid.uuid4().hex}"
    _made.append(folder)
    return folder


def remove_run_tables(spark: SparkSession) -> int:
    """Delete the folders that this process's jobs have made so far; returns their number.

    Call it once the results have been written or collected: DataFrames that jobs
    returned earlier can't be read afterwards.
    """
    removed = 0
    while _made:
        path = spark._jvm.org.apache.hadoop.fs.Path(_made.pop())
        removed += path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return removed


def materialize(df: DataFrame, job: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Write ``df`` as a table under the shared folder, with the writer's ``options``, and read it back.

    This cuts the lineage at a table that survives executor loss, so later
    passes (a fit, then a transform) do not recompute the upstream shuffles.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.mode("overwrite").format(fmt).options(**options).save(path)
    table = spark.read.format(fmt).load(path)
    _folders[table] = path
    return table


def remove_tables(*tables: DataFrame) -> None:
    """Delete ``tables`` that ``materialize`` returned, once nothing that is still to be computed reads them."""
    for table in tables:
        folder = _folders.pop(table)
        _made.remove(folder)
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def free_shuffle_files(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished jobs now, not when the driver next happens to run out of fresh memory.

    Worth a call between steps that each shuffle a good part of the data.
    """
    spark._jvm.System.gc()


def deal_rows(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """``df``, which has ``n_rows``, dealt by ``keys`` into tasks of about ``ROWS_PER_TASK``, so that what a task sorts doesn't grow with the table.

    With too few rows to give every core a task, it stays as it is.
    """
    tasks = -(-n_rows // ROWS_PER_TASK)
    return df.repartition(tasks, *keys) if tasks > df.sparkSession.sparkContext.defaultParallelism else df


def over_all_cores(df: DataFrame, n_rows: int, key: str) -> DataFrame:
    """``df``, which has ``n_rows``, dealt evenly over all cores, for fits that pass over it hundreds of times.

    A written table of few bytes is read back in few tasks, however many rows it has.  Below ``MANY_ROWS`` it stays as it is.
    """
    if n_rows < MANY_ROWS:
        return df
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-n_rows // ROWS_PER_TASK)), key)
