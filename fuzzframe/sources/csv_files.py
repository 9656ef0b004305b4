"""CSV tables: writing and reading them with a header line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as a CSV folder with a header line and no index column."""
    df.write.mode("overwrite").option("header", True).csv(path)
    return path


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
                   sep: str = ",") -> DataFrame:
    """Read one CSV table with a header; an explicit schema is used when given, else types are inferred."""
    reader = spark.read.option("header", True).option("sep", sep)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def double_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.DoubleType(), True) for c in columns])
