"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (shared) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def batch_path(table: str, batch_id: int) -> str:
    return f"{table}/batch_id={batch_id}"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write (or, on a replay, rewrite) the rows of one micro-batch."""
    df.write.mode("overwrite").parquet(batch_path(table, batch_id))


def read_batches(spark: SparkSession, table: str, schema: str, upto: int | None = None,
                 before: int | None = None) -> DataFrame:
    """Rows written by earlier micro-batches (``batch_id <= upto`` or ``< before``); empty when none yet."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema + ", batch_id int")
    df = spark.read.option("basePath", table).parquet(table)
    if upto is not None:
        df = df.where(F.col("batch_id") <= upto)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df


def run_available(stream_df: DataFrame, handler, checkpoint: str, output_mode: str = "append"):
    """Process everything available now through ``handler(batch_df, batch_id)`` and stop."""
    query = (stream_df.writeStream.foreachBatch(handler).outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query
