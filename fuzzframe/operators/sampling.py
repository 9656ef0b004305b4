"""Seeded sampling, permutations, batches and splits that do not depend on partitioning.

Every row gets a 64-bit hash of ``(seed, key)``; ordering rows by that hash
(key as tie-breaker) is a random permutation fixed by the seed and independent
of how the table is partitioned.  Ranks in that order come from the bucketed
running sums in ``ordering``, so no step puts a whole class or table in one
task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuzzframe.operators.ordering import hash_buckets, running_sums

LABEL_LIMIT = 10_000


def key_hash(seed: int, *keys: str | F.Column) -> F.Column:
    """64-bit hash of the seed and the key columns."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(k) if isinstance(k, str) else k for k in keys])


def hash_rank(df: DataFrame, key: str, seed: int, groups: Sequence[str] = (), extra_hash: Sequence = ()) -> DataFrame:
    """Add ``position``: 0-based rank by ``(hash, key)`` within each group."""
    hashed = df.withColumn("_h", key_hash(seed, *extra_hash, key))
    ranked = running_sums(hashed, list(groups), "_h", [], descending=False, tiebreak=[key],
                          bucket=hash_buckets("_h"))
    return ranked.withColumnRenamed("_index", "position").drop("_h")


def _group_counts(df: DataFrame, col: str) -> dict:
    rows = df.groupBy(col).count().limit(LABEL_LIMIT + 1).collect()
    if len(rows) > LABEL_LIMIT:
        raise ValueError(f"{col} has more than {LABEL_LIMIT} values; expected a class column")
    return {r[col]: r["count"] for r in rows}


def balanced_sample(df: DataFrame, class_col: str, k: int, seed: int, key: str = "file_path",
                    classes: Sequence[str] = ()) -> DataFrame:
    """Exactly ``k`` rows per class, chosen by seeded hash; fails when a class has fewer.

    ``classes`` names classes that must be there, even if no row has them.
    """
    counts = dict.fromkeys(classes, 0) | _group_counts(df, class_col)
    short = {c: n for c, n in counts.items() if n < k}
    if short:
        raise ValueError(f"classes with fewer than {k} rows: {short}")
    ranked = hash_rank(df, key, seed, [class_col])
    return ranked.where(F.col("position") < k).drop("position")


def shuffled_positions(df: DataFrame, key: str, seed: int) -> DataFrame:
    """A seeded permutation ``position`` of ``0 .. n-1`` over all rows."""
    return hash_rank(df, key, seed)


def epoch_batches(df: DataFrame, key: str, seed: int, epochs: int, batch_size: int) -> DataFrame:
    """One row per epoch and input row with a fresh permutation per epoch and its batch number."""
    expanded = df.select("*", F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"))
    ranked = hash_rank(expanded, key, seed, ["epoch"], extra_hash=[F.col("epoch")])
    return ranked.withColumn("batch", F.floor(F.col("position") / F.lit(batch_size)).cast("bigint"))


def stratified_quotas(counts: dict, share: float) -> dict:
    """Test rows per label: ``ceil(share * n)`` shared in proportion, largest remainders first.

    Ties between equal remainders go to the smaller label.
    """
    n = sum(counts.values())
    total = math.ceil(share * n - 1e-9)
    exact = {lab: total * c / n for lab, c in counts.items()} if n else {}
    quotas = {lab: math.floor(v) for lab, v in exact.items()}
    left = total - sum(quotas.values())
    order = sorted(exact, key=lambda lab: (-(exact[lab] - quotas[lab]), lab))
    for lab in order[:left]:
        quotas[lab] += 1
    return quotas


def stratified_split(df: DataFrame, label: str, key: str, share: float, seed: int) -> DataFrame:
    """Add ``is_test``: a share of rows per label in proportion to the label counts."""
    counts = _group_counts(df, label)
    quotas = stratified_quotas(counts, share)
    ranked = hash_rank(df, key, seed, [label])
    quota = F.lit(0)
    cases = None
    for lab, q in quotas.items():
        cond = F.col(label) == F.lit(lab)
        cases = F.when(cond, F.lit(q)) if cases is None else cases.when(cond, F.lit(q))
    quota = cases.otherwise(F.lit(0)) if cases is not None else quota
    return ranked.withColumn("is_test", F.col("position") < quota).drop("position")


def random_split(df: DataFrame, key: str, share: float, seed: int) -> DataFrame:
    """Add ``is_test``: exactly ``ceil(share * n)`` rows chosen by seeded hash."""
    n = df.count()
    total = math.ceil(share * n - 1e-9)
    ranked = hash_rank(df, key, seed)
    return ranked.withColumn("is_test", F.col("position") < F.lit(total)).drop("position")


def fold_column(df: DataFrame, label: str, key: str, folds: int, seed: int) -> DataFrame:
    """Add ``fold`` in ``0 .. folds-1``: stratified, each label dealt round-robin in hash order."""
    ranked = hash_rank(df, key, seed, [label])
    return ranked.withColumn("fold", F.pmod(F.col("position"), F.lit(folds)).cast("int")).drop("position")
