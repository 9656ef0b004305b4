"""Missing-value repair: row drops, null profiles, medians and the tiered policy.

Every data-dependent step is a *fit* (one aggregation with a small result,
returned to the driver as parameters) followed by a *transform* (a lazy
projection with those parameters as literals).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuzzframe.operators.quantiles import exact_medians
from fuzzframe.operators.reshape import melt_row

# Null-share tiers: fill up to FILL_MAX, the middle tier up to DROP_ABOVE, drop beyond.
FILL_MAX = 0.2
DROP_ABOVE = 0.4


def drop_null_rows(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Rows that have every column of ``subset``."""
    return df.na.drop(subset=list(subset))


def null_counts(df: DataFrame, columns: Sequence[str]) -> tuple[int, dict[str, int]]:
    """(row count, null count per column) in one aggregation."""
    row = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    return row["_n"], {c: row[c] for c in columns}


def tier_of(share: F.Column, fill_max: float = FILL_MAX, drop_above: float = DROP_ABOVE) -> F.Column:
    """none for share 0, fill up to ``fill_max``, middle up to ``drop_above``, drop beyond."""
    return (F.when(share == 0, "none").when(share <= fill_max, "fill")
            .when(share <= drop_above, "middle").otherwise("drop"))


def null_profile(df: DataFrame, columns: Sequence[str], fill_max: float = FILL_MAX,
                 drop_above: float = DROP_ABOVE, only_with_nulls: bool = False) -> DataFrame:
    """Null count, share and repair tier per column, as a long table (one aggregation)."""
    agg = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_c{i}") for i, c in enumerate(columns)])
    items = [(c, [("null_count", F.col(f"_c{i}").cast("bigint")),
                  ("null_share", F.try_divide(F.col(f"_c{i}").cast("double"), F.col("_n")))])
             for i, c in enumerate(columns)]
    out = melt_row(agg, items).withColumn("tier", tier_of(F.col("null_share"), fill_max, drop_above))
    if only_with_nulls:
        out = out.where(F.col("null_count") > 0)
    return out


def impute(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    """Replace the nulls of each column by its fitted value."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast("double"))
                           for c, v in values.items() if v is not None})


@dataclass(frozen=True)
class RepairModel:
    """Fitted missing-value policy: columns to drop and the fill value of the rest."""

    shares: dict[str, float]
    dropped: tuple[str, ...]
    fills: dict[str, float | None] = field(default_factory=dict)

    @property
    def kept(self) -> list[str]:
        return [c for c in self.shares if c not in self.dropped]

    def transform(self, df: DataFrame) -> DataFrame:
        return impute(df.drop(*self.dropped), self.fills)


def fit_repair(df: DataFrame, columns: Sequence[str], drop_above: float = DROP_ABOVE,
               fill_max: float = FILL_MAX, middle_fill: Sequence[str] | None = None) -> RepairModel:
    """Fit the tiered policy: drop columns with null share above ``drop_above``.

    Nulls of the kept columns become their exact median.  By default every kept
    column is filled; ``middle_fill`` restricts the middle tier (share above
    ``fill_max``) to a named list, leaving the nulls of other middle columns.
    """
    n, counts = null_counts(df, columns)
    shares = {c: (counts[c] / n if n else 0.0) for c in columns}
    dropped = tuple(c for c in columns if shares[c] > drop_above)
    fill_cols = []
    for c in columns:
        if c in dropped:
            continue
        if middle_fill is not None and shares[c] > fill_max and c not in middle_fill:
            continue
        fill_cols.append(c)
    medians = exact_medians(df, fill_cols) if fill_cols else {}
    return RepairModel(shares=shares, dropped=dropped, fills=medians)


def fit_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each column over its non-null values."""
    return exact_medians(df, columns)


def minmax_bounds(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """(min, max) of each column in one aggregation."""
    row = df.agg(*[e for i, c in enumerate(columns)
                   for e in (F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}"))]).first()
    return {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(columns)}


def minmax_scale(df: DataFrame, bounds: dict[str, tuple[float, float]]) -> DataFrame:
    """``(x - lo) / (hi - lo)``; a constant column becomes 0 (MLlib's scaler would give 0.5)."""
    exprs = {}
    for c, (lo, hi) in bounds.items():
        if lo is None or hi is None or hi == lo:
            exprs[c] = F.when(F.col(c).isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0))
        else:
            exprs[c] = (F.col(c) - F.lit(float(lo))) / F.lit(float(hi) - float(lo))
    return df.withColumns(exprs)
