"""Null- and zero-safe arithmetic on Columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_double() -> Column:
    """A typed NULL double literal."""
    return F.lit(None).cast("double")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes SQL NULL, so that averages and comparisons skip it."""
    return F.nanvl(col(c), null_double())


def ratio_or_zero(num: Column, den: Column) -> Column:
    """``num / den``, or 0 when the denominator is 0 (metric convention)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def strict_least(cols: Iterable[Column]) -> Column:
    """Minimum that is NULL as soon as any argument is NULL (``least`` skips nulls)."""
    cols = list(cols)
    if len(cols) == 1:
        return cols[0]
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | c.isNull()
    return F.when(any_null, null_double()).otherwise(F.least(*cols))


def strict_greatest(cols: Iterable[Column]) -> Column:
    """Maximum that is NULL as soon as any argument is NULL."""
    cols = list(cols)
    if len(cols) == 1:
        return cols[0]
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | c.isNull()
    return F.when(any_null, null_double()).otherwise(F.greatest(*cols))


def pearson_from_moments(n: Column, sxx: Column, syy: Column, sxy: Column, constant: Column) -> Column:
    """Pearson r from co-moments; NULL when n < 2 or either side is constant.

    ``constant`` says whether a side has one value only.  The moments can't tell:
    merging partial sums leaves a tiny variance.
    """
    return (F.when((n < 2) | constant | (sxx <= 0) | (syy <= 0), null_double())
            .otherwise(sxy / F.sqrt(sxx * syy)))


def hours_between(earlier: str, later: str) -> Column:
    """Hours with fractions from one timestamp column to another, whatever the session's time zone; negative if they are swapped."""
    gap = F.col(later) - F.col(earlier)
    day, hour, minute, second = (F.extract(F.lit(part), gap) for part in ("DAY", "HOUR", "MINUTE", "SECOND"))
    return day * 24 + hour + minute / 60 + second.cast("double") / 3600


def micros(time: str) -> Column:
    """Microseconds since 1970 on the clock that the timestamp column shows, whatever the session's time zone."""
    gap = F.col(time).cast("timestamp_ntz") - F.lit("1970-01-01").cast("timestamp_ntz")
    day, hour, minute, second = (F.extract(F.lit(part), gap) for part in ("DAY", "HOUR", "MINUTE", "SECOND"))
    return ((day.cast("bigint") * 24 + hour) * 60 + minute) * 60_000_000 + (second * 1_000_000).cast("bigint")
