"""Connected components of a graph that lives in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuzzframe.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every node of ``edges`` (``a``, ``b``).

    Alternates the large-star and small-star steps: each links the neighbours of
    a node to the smallest of them, until every edge points at its component.
    Both steps are aggregations and joins on the edges, so no node's neighbours
    are gathered in one row.  Edges with a null end are ignored.
    """
    higher, lower = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    now = materialize(edges.where("a <> b").select(higher, lower).distinct(), "edges")
    state = None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(
            F.col("b").alias("a"), F.col("least").alias("b")))).alias("edge")).select("edge.*")
        now = materialize(small.where("a > b").distinct(), "edges")
        seen = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state:
            break
        state = seen
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
