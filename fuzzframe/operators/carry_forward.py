"""Fill gaps with the last known value of the same group, also where one group holds much of the table.

A window over a whole group would put it into one task.  Here groups of more than
``ROWS_PER_RANGE`` rows are cut into time ranges of whole hours.  Each range is filled by a
window of its own, and the values known at its end go on to the next ranges through a
table with one row per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuzzframe.session import deal_rows

ROWS_PER_RANGE = 20_000


def carry_forward(df: DataFrame, group: str, time: str, ties: Sequence[str], columns: Sequence[str],
                  rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """``df`` with the nulls of ``columns`` replaced by the nearest earlier value of the ``group``, and ``n_filled``.

    Rows are ordered by ``time``, then by ``ties``.  ``n_filled`` counts the values that a row
    got.  ``df`` is read several times, so it should be a written table.
    """
    hour = F.date_diff(F.col(time), F.lit("1970-01-01").cast("date")) * 24 + F.hour(time)
    long = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"), F.min(hour).alias("_from"), F.max(hour).alias("_to")).where(
        F.col("_n") > rows_per_range)
    width = F.ceil((F.col("_to") - F.col("_from") + 1) / F.ceil(F.col("_n") / rows_per_range))
    ranges = long.select(group, "_from", width.alias("_width"))
    # One row per group of more than rows_per_range.  A shuffle by group would put all rows of such a group into one task.
    cut = df.join(F.broadcast(ranges), group, "left").withColumn(
        "_range", F.coalesce(F.floor((hour - F.col("_from")) / F.col("_width")), F.lit(0))).drop("_width")

    known = [f"_known_{c}" for c in columns]
    order = F.struct(time, *ties)
    last = cut.where(F.col("_from").isNotNull()).groupBy(group, "_range").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(k) for c, k in zip(columns, known)])
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(group, "_range", *[F.last(k, ignorenulls=True).over(earlier).alias(k) for k in known])

    upto = Window.partitionBy(group, "_range").orderBy(time, *ties).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = deal_rows(cut.drop("_from"), df.count(), group, "_range").select("*", *[F.last(c, ignorenulls=True).over(upto).alias(f"_last_{c}") for c in columns])
    filled = inside.join(carried, [group, "_range"], "left")
    value = {c: F.coalesce(f"_last_{c}", k) for c, k in zip(columns, known)}
    count = sum((F.col(c).isNull() & v.isNotNull()).cast("int") for c, v in value.items())
    return filled.select(*[value[c].alias(c) if c in value else c for c in df.columns], count.alias("n_filled"))
