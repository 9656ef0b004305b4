"""Wide <-> long reshaping without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def melt(df: DataFrame, ids: Sequence[str], columns: Sequence[str], name: str = "measure",
         value: str = "value", drop_nulls: bool = False) -> DataFrame:
    """One row per id row and column: ``(*ids, name, value)`` via ``inline`` (a narrow generate)."""
    structs = [F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in columns]
    out = df.select(*ids, F.inline(F.array(*structs)))
    if drop_nulls:
        out = out.where(F.col(value).isNotNull())
    return out


def melt_row(row_df: DataFrame, items: Sequence[tuple[str, Sequence[tuple[str, Column]]]],
             name: str = "measure") -> DataFrame:
    """Unpivot a one-row aggregate: one output row per item, fields given as expressions."""
    structs = [F.struct(F.lit(key).alias(name), *[expr.alias(field) for field, expr in fields])
               for key, fields in items]
    return row_df.select(F.inline(F.array(*structs)))
