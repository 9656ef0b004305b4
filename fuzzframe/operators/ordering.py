"""Global ranks and running sums without a single-partition window.

A window ordered over a whole group puts the group into one task.  Here the
ordering column is first cut into ordered buckets (splits from an approximate
quantile sketch), every bucket is totalled, the totals of the earlier buckets
are added as offsets (a table of at most ``groups x buckets`` rows, joined back
as adaptive execution sees fit), and the running sums inside a bucket come
from a window partitioned by ``(groups, bucket)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuzzframe.session import materialize

BUCKETS = 1024


def ordered_buckets(df: DataFrame, order_col: str, buckets: int = BUCKETS,
                    rel_error: float = 0.001) -> DataFrame:
    """Add ``_bucket``: ordered ranges of ``order_col`` holding about equal row counts."""
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.where(F.col(order_col).isNotNull()).approxQuantile(order_col, probs, rel_error)
    splits = sorted(set(float(c) for c in cuts))
    splits = [float("-inf")] + [s for s in splits if s not in (float("-inf"), float("inf"))] + [float("inf")]
    if len(splits) < 3:  # no rows, or infinite values only
        return df.withColumn("_bucket", F.lit(0))
    tmp = "_bucket_in"
    staged = df.withColumn(tmp, F.col(order_col).cast("double"))
    out = Bucketizer(splits=splits, inputCol=tmp, outputCol="_bucket_d", handleInvalid="keep").transform(staged)
    return out.withColumn("_bucket", F.col("_bucket_d").cast("int")).drop(tmp, "_bucket_d")


def hash_buckets(hash_col: str, bits: int = 10) -> F.Column:
    """Ordered buckets of a 64-bit hash from its top ``bits`` bits.

    A seeded hash is uniform, so equal-width buckets hold about equal row
    counts without a sketch.  Flipping the sign bit maps signed order to
    unsigned order, so the buckets ascend with the hash.
    """
    flipped = F.col(hash_col).bitwiseXOR(F.lit(-(2 ** 63)))
    return F.shiftrightunsigned(flipped, 64 - bits).cast("int")


def running_sums(df: DataFrame, groups: Sequence[str], order_col: str, sums: Sequence[str],
                 descending: bool = True, tiebreak: Sequence[str] = (), buckets: int = BUCKETS,
                 bucket: F.Column | None = None, written: bool = False) -> DataFrame:
    """Inclusive running sums of ``sums`` and a 0-based ``_index`` in ``order_col`` order per group.

    Rows must be distinct in ``(groups, order_col, tiebreak)`` for the order to be total.
    ``bucket``, when given, is an integer column that ascends with ``order_col``
    (for example ``hash_buckets``) and replaces the quantile sketch.
    ``written`` says that ``df`` is already a written table, so it is not written again.
    """
    groups = list(groups)
    if bucket is not None:
        b = df.withColumn("_bucket", bucket)
    else:
        # Two passes read the input (the split sketch, then the ranking), so it is
        # written once; this also keeps the plans of both passes small.
        b = ordered_buckets(df if written else materialize(df, "ordered_input"), order_col, buckets)
    totals = b.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_bn"),
                                               *[F.sum(s).alias(f"_bt_{s}") for s in sums])
    bucket_order = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    before = Window.partitionBy(*groups).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, "_bucket",
                            F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off_n"),
                            *[F.coalesce(F.sum(f"_bt_{s}").over(before), F.lit(0)).alias(f"_off_{s}")
                              for s in sums])
    key_order = [F.col(order_col).desc() if descending else F.col(order_col).asc()]
    key_order += [F.col(t).asc() for t in tiebreak]
    inside = Window.partitionBy(*groups, "_bucket").orderBy(*key_order)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = b.select("*", (F.row_number().over(inside) - 1).alias("_local"),
                      *[F.sum(s).over(upto).alias(f"_run_{s}") for s in sums])
    joined = ranked.join(offsets, [*groups, "_bucket"], "left")
    return joined.select(
        *[c for c in b.columns if c != "_bucket"],
        (F.col("_off_n") + F.col("_local")).cast("bigint").alias("_index"),
        *[(F.col(f"_off_{s}") + F.col(f"_run_{s}")).alias(f"cum_{s}") for s in sums])
