"""Statistics over the last hours before each row, split by time so that no long series fills one task.

A trailing window of one span touches at most two spans of time: the row's own, up to the row, and the one
before, from the window's start on.  Each row therefore goes to its own span and, as a neighbour, to the next; every
span is a partition of its own.  Both parts grow row by row, one forwards and one backwards in time, so the work
doesn't depend on how many rows a window holds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuzzframe.functions.columns import micros
from fuzzframe.session import deal_rows

HOUR = 3_600_000_000


def trailing_stats(rows: DataFrame, group: str, time: str, columns: Sequence[str], hours: int = 24) -> DataFrame:
    """Add ``n_window`` and each column's ``_mean``, ``_min`` and ``_max`` over the group's rows of the last ``hours``.

    The window starts just after the time ``hours`` before the row and ends with the row's own time, other rows of
    that time included.  Nulls are skipped.  ``rows`` should be a written table, since they are counted first.
    """
    span = hours * HOUR
    own = F.floor(micros(time) / span)
    dealt = rows.withColumns({"_own": own, "_at": F.pmod(micros(time), F.lit(span))}).withColumn("_span", F.explode(F.array("_own", F.col("_own") + 1)))
    dealt = deal_rows(dealt, 2 * rows.count(), group, "_span")
    is_own = F.col("_span") == F.col("_own")
    spans = Window.partitionBy(group, "_span")
    # Later in the span before means less than a span ago.
    parts = [(is_own, spans.orderBy("_at").rangeBetween(Window.unboundedPreceding, 0)),
             (~is_own, spans.orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, -1))]

    def over_both(f: Callable[[Column], Column], value: Column) -> list[Column]:
        return [f(F.when(part, value)).over(window) for part, window in parts]

    def total(f: Callable[[Column], Column], value: Column) -> Column:
        return sum(F.coalesce(part, F.lit(0)) for part in over_both(f, value))

    stats = [total(F.count, F.lit(1)).alias("n_window")]
    for c in columns:
        stats += [F.try_divide(total(F.sum, F.col(c)), total(F.count, F.col(c))).alias(f"{c}_mean"),
                  F.least(*over_both(F.min, F.col(c))).alias(f"{c}_min"), F.greatest(*over_both(F.max, F.col(c))).alias(f"{c}_max")]
    return dealt.select("*", *stats).where(is_own).drop("_at", "_own", "_span")
