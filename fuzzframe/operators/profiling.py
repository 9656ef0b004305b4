"""Column profiles: summaries, correlations, histograms, densities and box plots.

These are the tables behind distribution and correlation charts.  Each
profile reads its input once per fit; all columns are handled in the same
pass, never one job per column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuzzframe.functions.columns import pearson_from_moments
from fuzzframe.operators.quantiles import exact_quantiles, long_values
from fuzzframe.operators.reshape import melt_row


def column_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, min, max, mean and sample standard deviation per column (long form)."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.count(c).alias(f"n{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}"),
                 F.avg(c).alias(f"m{i}"), F.stddev_samp(c).alias(f"s{i}")]
    row = df.agg(*aggs)
    items = [(c, [("n", F.col(f"n{i}").cast("bigint")), ("min", F.col(f"lo{i}").cast("double")),
                  ("max", F.col(f"hi{i}").cast("double")), ("mean", F.col(f"m{i}").cast("double")),
                  ("stddev", F.col(f"s{i}").cast("double"))])
             for i, c in enumerate(columns)]
    return melt_row(row, items)


def correlation_matrix(df: DataFrame, columns: Sequence[str], ordered: bool = True,
                       diagonal: bool = True) -> DataFrame:
    """Pearson r of column pairs over rows where both are present, with that row count.

    Each row is expanded to one ``(i, j, x, y)`` entry per unordered pair of
    present values and reduced by pair with map-side partial aggregation; the
    expressions stay small however many columns there are.  ``ordered`` mirrors every pair;
    otherwise only ``measure_a < measure_b`` (by name) is returned.
    """
    cols = list(columns)
    # Each row's values form one small array; two position explodes give the (i, x), (j, y) pairs
    # with j >= i, and incomplete pairs (which add nothing) are dropped before the partial aggregation.
    values = F.array(*[F.col(c).cast("double") for c in cols])
    first = df.select(values.alias("v")).select("v", F.posexplode("v").alias("i", "x")) \
        .where(F.col("x").isNotNull())
    low = F.col("j") >= F.col("i") if diagonal else F.col("j") > F.col("i")
    long = first.select("i", "x", F.posexplode("v").alias("j", "y")).where(low & F.col("y").isNotNull())
    moments = long.groupBy("i", "j").agg(
        F.regr_count("y", "x").alias("n"), F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"), F.regr_sxy("y", "x").alias("sxy"),
        ((F.min("x") == F.max("x")) | (F.min("y") == F.max("y"))).alias("constant"))
    pairs = [(i, j, min(cols[i], cols[j]), max(cols[i], cols[j]))
             for i in range(len(cols)) for j in range(i if diagonal else i + 1, len(cols))]
    names = df.sparkSession.createDataFrame(pairs, "i int, j int, measure_a string, measure_b string")
    # Every pair appears in ``names``: pairs without complete rows get n = 0 and a null r.
    joined = F.broadcast(names).join(moments, ["i", "j"], "left")
    n = F.coalesce(F.col("n"), F.lit(0.0))
    r = pearson_from_moments(n, F.col("sxx"), F.col("syy"), F.col("sxy"), F.col("constant"))
    upper = joined.select("measure_a", "measure_b", r.alias("r"), n.cast("bigint").alias("n"))
    if not diagonal:
        upper = upper.where(F.col("measure_a") != F.col("measure_b"))
    if not ordered:
        return upper
    # Both orientations come from the one aggregation; a diagonal pair is not mirrored.
    a, b = F.col("measure_a"), F.col("measure_b")
    mirror = F.when(a != b, F.struct(b.alias("measure_a"), a.alias("measure_b"), "r", "n"))
    both = F.array(F.struct(a.alias("measure_a"), b.alias("measure_b"), "r", "n"), mirror)
    return upper.select(F.inline(F.filter(both, lambda e: e.isNotNull())))


def correlation_with(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Pearson r and pair count of every column with ``target`` (one aggregation)."""
    aggs = []
    for i, c in enumerate(columns):
        x, y = F.col(c).cast("double"), F.col(target).cast("double")
        aggs += [F.regr_count(y, x).alias(f"n{i}"), F.regr_sxx(y, x).alias(f"sxx{i}"),
                 F.regr_syy(y, x).alias(f"syy{i}"), F.regr_sxy(y, x).alias(f"sxy{i}")]
        both_x, both_y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
        aggs.append(((F.min(both_x) == F.max(both_x)) | (F.min(both_y) == F.max(both_y))).alias(f"constant{i}"))
    row = df.agg(*aggs)
    items = [(c, [("r", pearson_from_moments(F.col(f"n{i}"), F.col(f"sxx{i}"), F.col(f"syy{i}"),
                                             F.col(f"sxy{i}"), F.col(f"constant{i}"))),
                  ("n", F.col(f"n{i}").cast("bigint"))])
             for i, c in enumerate(columns)]
    return melt_row(row, items)


def value_bounds(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple]:
    """(count, min, max, stddev_samp) per column, one aggregation, returned to the driver."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.count(c).alias(f"n{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}"),
                 F.stddev_samp(c).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"n{i}"], row[f"lo{i}"], row[f"hi{i}"], row[f"s{i}"]) for i, c in enumerate(columns)}


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width bins between each column's min and max; the last bin also holds the max.

    Empty bins are kept; a constant column gives one bin with ``lo = hi``;
    an all-null column gives no rows.  Bin numbers are computed in the wide
    row with the fitted bounds as literals, then the rows are unpivoted and
    counted with map-side partial aggregation.
    """
    spark = df.sparkSession
    bounds = value_bounds(df, columns)
    live = [(c, b) for c, b in bounds.items() if b[0]]
    if not live:
        return _empty(spark, "measure string, bin int, lo double, hi double, count bigint")
    structs = []
    grid = []
    for c, (n, lo, hi, _) in live:
        lo, hi = float(lo), float(hi)
        x = F.col(c).cast("double")
        if hi == lo:
            b = F.lit(1)
            grid.append((c, 1, lo, hi))
        else:
            width = (hi - lo) / bins
            b = F.least(F.floor((x - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
            grid += [(c, i, lo + (i - 1) * width, lo + i * width) for i in range(1, bins + 1)]
        structs.append(F.when(x.isNotNull(), F.struct(F.lit(c).alias("measure"), b.alias("bin"))))
    counted = (df.select(F.explode(F.filter(F.array(*structs), lambda s: s.isNotNull())).alias("s"))
               .groupBy("s.measure", "s.bin").agg(F.count(F.lit(1)).alias("count")))
    frame = spark.createDataFrame(grid, "measure string, bin int, lo double, hi double")
    return (frame.join(counted, ["measure", "bin"], "left")
            .select("measure", "bin", "lo", "hi", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def density_curve(df: DataFrame, columns: Sequence[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced points from min to max.

    Bandwidth is Scott's rule ``s * n^(-1/5)``.  Distinct values are counted
    first; each then contributes to every grid point through a ``sequence``
    generate, weighted by its count, and the contributions are summed by
    ``(measure, k)`` with map-side partial aggregation.  Columns with fewer
    than two values or zero spread give no rows.
    """
    spark = df.sparkSession
    bounds = value_bounds(df, columns)
    live = [(c, b) for c, b in bounds.items() if b[0] and b[0] >= 2 and b[1] < b[2]]
    if not live:
        return _empty(spark, "measure string, k int, x double, density double")
    params = []
    for i, (c, (n, lo, hi, s)) in enumerate(live):
        h = float(s) * float(n) ** (-0.2)
        params.append((i, c, float(lo), (float(hi) - float(lo)) / (points - 1), h,
                       1.0 / (n * h * math.sqrt(2.0 * math.pi))))
    par = spark.createDataFrame(params, "i int, measure string, lo double, step double, h double, norm double")
    # Equal values are counted once, so each distinct value meets the grid once.
    values = F.array(*[F.col(c).cast("double") for c, _ in live])
    distinct = (df.select(F.posexplode(values).alias("i", "v")).where(F.col("v").isNotNull())
                .groupBy("i", "v").agg(F.count(F.lit(1)).alias("w")))
    grid = (distinct.join(F.broadcast(par.drop("measure", "norm")), "i")
            .select("i", "v", "w", "lo", "step", "h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k")))
    xk = F.col("lo") + F.col("k") * F.col("step")
    contrib = F.col("w") * F.exp(-F.pow(xk - F.col("v"), 2) / (F.lit(2.0) * F.col("h") * F.col("h")))
    totals = grid.groupBy("i", "k").agg(F.sum(contrib).alias("total"))
    return (totals.join(F.broadcast(par), "i")
            .select("measure", F.col("k").cast("int").alias("k"),
                    (F.col("lo") + F.col("k") * F.col("step")).alias("x"),
                    (F.col("total") * F.col("norm")).alias("density")))


def box_fences(df: DataFrame, columns: Sequence[str], whisker: float = 1.5) -> dict[str, dict]:
    """Exact quartiles (linear interpolation) and Tukey fences per column with values."""
    q = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    out = {}
    for c in columns:
        q1, med, q3 = q[c]
        if q1 is None:
            continue
        iqr = q3 - q1
        out[c] = {"q1": q1, "median": med, "q3": q3,
                  "fence_lo": q1 - whisker * iqr, "fence_hi": q3 + whisker * iqr}
    return out


def box_stats(df: DataFrame, columns: Sequence[str], whisker: float = 1.5) -> DataFrame:
    """Quartiles, fences, whiskers (extreme values inside the fences) and outlier counts."""
    spark = df.sparkSession
    fences = box_fences(df, columns, whisker)
    if not fences:
        return _empty(spark, "measure string, q1 double, median double, q3 double, fence_lo double, "
                             "fence_hi double, whisker_lo double, whisker_hi double, n_outliers bigint")
    aggs = []
    names = list(fences)
    for i, c in enumerate(names):
        f = fences[c]
        x = F.col(c).cast("double")
        inside = x.between(F.lit(f["fence_lo"]), F.lit(f["fence_hi"]))
        aggs += [F.min(F.when(inside, x)).alias(f"wl{i}"), F.max(F.when(inside, x)).alias(f"wh{i}"),
                 F.count_if(x.isNotNull() & ~inside).alias(f"no{i}")]
    row = df.agg(*aggs)
    items = [(c, [("q1", F.lit(fences[c]["q1"])), ("median", F.lit(fences[c]["median"])),
                  ("q3", F.lit(fences[c]["q3"])), ("fence_lo", F.lit(fences[c]["fence_lo"])),
                  ("fence_hi", F.lit(fences[c]["fence_hi"])), ("whisker_lo", F.col(f"wl{i}")),
                  ("whisker_hi", F.col(f"wh{i}")), ("n_outliers", F.col(f"no{i}").cast("bigint"))])
             for i, c in enumerate(names)]
    return melt_row(row, items)


def box_outliers(df: DataFrame, key: str, columns: Sequence[str], whisker: float = 1.5) -> DataFrame:
    """Every value strictly outside its column's fences, with the side (low or high)."""
    spark = df.sparkSession
    fences = box_fences(df, columns, whisker)
    if not fences:
        return _empty(spark, f"{key} string, measure string, value double, side string")
    structs = []
    for c, f in fences.items():
        x = F.col(c).cast("double")
        side = F.when(x < F.lit(f["fence_lo"]), "low").when(x > F.lit(f["fence_hi"]), "high")
        structs.append(F.when(side.isNotNull(), F.struct(
            F.lit(c).alias("measure"), x.alias("value"), side.alias("side"))))
    return (df.select(key, F.explode(F.filter(F.array(*structs), lambda s: s.isNotNull())).alias("s"))
            .select(key, "s.measure", "s.value", "s.side"))


def approx_quartiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float] = (0.25, 0.5, 0.75),
                     accuracy: int = 1_000) -> DataFrame:
    """Count and approximate quantiles per column from one pass of fixed-size sketches.

    The rank error is at most ``n / accuracy``; columns without values give no row.
    The sketches are merged by column, so no task gathers those of all columns.
    """
    return long_values(df, columns).groupBy("measure").agg(
        F.count("value").alias("n"), F.percentile_approx("value", list(probs), accuracy).alias("q"))


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


__all__ = ["column_summary", "correlation_matrix", "correlation_with", "histogram", "density_curve",
           "box_stats", "box_outliers", "box_fences", "approx_quartiles", "value_bounds"]
