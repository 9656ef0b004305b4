"""Exact order statistics without holding a column in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which does not scale to a column of a billion values.
Here an exact quantile is found by bracketing, with all columns handled
together in long form ``(measure, value)`` so each pass is one grouped
aggregate rather than a very wide one:

1. one ``groupBy(measure)`` gives each column's count and an approximate
   bracket (``percentile_approx``, rank error at most ``n / accuracy``) around
   every wanted rank;
2. the wanted ranks form a small table (columns x probabilities x 2 rows),
   broadcast to the values; one ``groupBy(target)`` counts, per rank, the
   values below its bracket and inside it;
3. a bracket holding at most its share of ``max_fetch`` values is fetched and
   the rank read off; a bracket whose values are all equal needs no fetch; a larger one
   is cut into ``buckets`` equal-width buckets, counted per bucket, and
   narrowed to the bucket that holds the rank, and step 2 repeats.

Only bounded brackets and bucket counts reach the driver.  Each narrowing
divides a bracket by about ``buckets``, so realistic tables need at most
two or three passes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCURACY = 10_000
MAX_FETCH = 100_000
BUCKETS = 1024
MAX_PASSES = 30

TARGET_SCHEMA = "tid int, measure string, lo double, hi double"


def long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(measure, value)`` for every non-null value of the columns."""
    cells = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                      for c in columns])
    return df.select(F.inline(cells)).where(F.col("value").isNotNull())


def _resolve(values: DataFrame, targets: list[list], max_fetch: int,
             buckets: int) -> dict[tuple[str, int], float]:
    """Steps 2 and 3 for targets ``[measure, k, lo, hi]``: count, fetch small brackets, narrow large ones."""
    spark = values.sparkSession
    result: dict[tuple[str, int], float] = {}
    pending = targets
    passes = 0
    while pending:
        passes += 1
        if passes > MAX_PASSES:
            raise RuntimeError("order statistics did not converge")
        table = spark.createDataFrame([(i, c, float(lo), float(hi)) for i, (c, k, lo, hi) in enumerate(pending)],
                                      TARGET_SCHEMA)
        joined = values.join(F.broadcast(table), "measure")
        inside = F.col("value").between(F.col("lo"), F.col("hi"))
        stats = {r["tid"]: r for r in joined.groupBy("tid").agg(
            F.count_if(F.col("value") < F.col("lo")).alias("below"),
            F.count_if(inside).alias("inside"),
            F.min(F.when(inside, F.col("value"))).alias("vlo"),
            F.max(F.when(inside, F.col("value"))).alias("vhi")).collect()}
        fetch, narrow, nxt = [], [], []
        for i, (c, k, lo, hi) in enumerate(pending):
            r = stats.get(i)
            below, count = (r["below"], r["inside"]) if r is not None else (0, 0)
            if not below <= k < below + count:
                # The bracket missed the rank: retry over the whole range.
                nxt.append([c, k, -math.inf, math.inf])
            elif r["vlo"] == r["vhi"]:
                result[(c, k)] = float(r["vlo"])
            elif count * len(pending) <= max_fetch:
                fetch.append(i)
            else:
                narrow.append(i)
        if fetch:
            got: dict[int, list[float]] = {}
            for r in joined.where(inside & F.col("tid").isin(fetch)).select("tid", "value").collect():
                got.setdefault(r["tid"], []).append(r["value"])
            for i in fetch:
                c, k = pending[i][0], pending[i][1]
                result[(c, k)] = sorted(got[i])[k - stats[i]["below"]]
        if narrow:
            sub = spark.createDataFrame(
                [(i, pending[i][0], float(stats[i]["vlo"]), float(stats[i]["vhi"])) for i in narrow], TARGET_SCHEMA)
            within = values.join(F.broadcast(sub), "measure").where(F.col("value").between(F.col("lo"), F.col("hi")))
            pos = F.floor((F.col("value") - F.col("lo")) / (F.col("hi") - F.col("lo")) * F.lit(buckets))
            counts: dict[int, dict[int, int]] = {}
            for r in within.groupBy("tid", F.least(pos, F.lit(buckets - 1)).cast("int").alias("b")).count().collect():
                counts.setdefault(r["tid"], {})[r["b"]] = r["count"]
            for i in narrow:
                c, k = pending[i][0], pending[i][1]
                vlo, vhi = float(stats[i]["vlo"]), float(stats[i]["vhi"])
                width = (vhi - vlo) / buckets
                rank = k - stats[i]["below"]
                seen, chosen = 0, buckets - 1
                for b in sorted(counts[i]):
                    seen += counts[i][b]
                    if seen > rank:
                        chosen = b
                        break
                # A sliver of slack on each side absorbs rounding at the bucket edges.
                slack = width * 1e-6
                nxt.append([c, k, max(vlo, vlo + chosen * width - slack), min(vhi, vlo + (chosen + 1) * width + slack)])
        pending = nxt
    return result


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                    accuracy: int = ACCURACY, max_fetch: int = MAX_FETCH,
                    buckets: int = BUCKETS) -> dict[str, list[float | None]]:
    """Quantiles by linear interpolation at position ``p (n - 1)`` of the sorted non-null values.

    Matches ``percentile`` / pandas ``quantile`` / DuckDB ``quantile_cont``.  A
    column without values gives ``None`` for every probability.
    """
    columns = list(columns)
    if not columns:
        return {}
    values = long_values(df, columns)
    delta = 5.0 / accuracy
    fracs = [f for p in probs for f in (max(0.0, p - delta), min(1.0, p + delta))]
    first = {r["measure"]: r for r in values.groupBy("measure").agg(
        F.count("value").alias("n"), F.percentile_approx("value", fracs, accuracy).alias("a")).collect()}
    plan: dict[str, list | None] = {}
    targets: dict[tuple[str, int], list] = {}
    for c in columns:
        r = first.get(c)
        if r is None or r["n"] == 0:
            plan[c] = None
            continue
        n, approx = r["n"], r["a"]
        entries = []
        for j, p in enumerate(probs):
            pos = p * (n - 1)
            k0 = int(math.floor(pos))
            k1 = min(k0 + 1, n - 1)
            entries.append((k0, k1, pos - k0))
            lo, hi = float(approx[2 * j]), float(approx[2 * j + 1])
            for k in (k0, k1):
                if (c, k) in targets:
                    t = targets[(c, k)]
                    t[2], t[3] = min(t[2], lo), max(t[3], hi)
                else:
                    targets[(c, k)] = [c, k, lo, hi]
        plan[c] = entries
    stats = _resolve(values, list(targets.values()), max_fetch, buckets)
    out: dict[str, list[float | None]] = {}
    for c in columns:
        if plan[c] is None:
            out[c] = [None] * len(probs)
            continue
        vals = []
        for k0, k1, frac in plan[c]:
            v0, v1 = stats[(c, k0)], stats[(c, k1)]
            if frac == 0:
                vals.append(v0)
            elif frac == 0.5:
                vals.append((v0 + v1) / 2.0)
            else:
                vals.append(v0 + (v1 - v0) * frac)
        out[c] = vals
    return out


def exact_medians(df: DataFrame, columns: Sequence[str], **kw) -> dict[str, float | None]:
    """Exact median of each column (mean of the two middle values when the count is even)."""
    q = exact_quantiles(df, columns, [0.5], **kw)
    return {c: v[0] for c, v in q.items()}
