"""Exact top-k search by inner product with vector-approximation files.

Vectors are dealt into blocks.  For every block of queries and block of vectors,
the scan reads only a 4-bit cell per component, which bounds each inner product
from both sides.  The exact vectors are then read from the best bound down until
no bound reaches the k-th result.  The best of all blocks are merged, so the
result is exact and no task holds more than two blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuzzframe.session import materialize
from fuzzframe.sources.tables import read_table

TOP = 20
CELLS = 16
VECTOR_BLOCK = 4096
QUERY_BLOCK = 2048
SCALE = 64
QUERY_EVERY = 20

_FOUND = "query_id long, vec_id long, score long"


def whole_components(vector: Column, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of each component; null if the vector or a component is null or not finite."""
    doubles = F.transform(vector, lambda x: x.cast("double"))
    sound = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(sound, F.transform(doubles, lambda x: F.floor(x * scale).cast("long")))


def top_in_block(queries: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, vector_ids: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows (query, vector, score) of the ``k`` best vectors of each query; ties go to the smaller id."""
    low, high = vectors.min(axis=0), vectors.max(axis=0)
    width = np.maximum(1, -(-(high - low + 1) // CELLS))
    cells = ((vectors - low) // width).astype(np.uint8)
    floor = (low + cells * width).astype(np.float64)
    ceiling = np.minimum(floor + (width - 1), high)
    up, down = np.maximum(queries, 0).astype(np.float64), np.minimum(queries, 0).astype(np.float64)
    most, least = up @ ceiling.T + down @ floor.T, up @ floor.T + down @ ceiling.T
    found: tuple[list, list, list] = ([], [], [])
    for row, (name, query) in enumerate(zip(query_ids, queries)):
        own = vector_ids == name
        bound, sure = np.where(own, -np.inf, most[row]), np.where(own, -np.inf, least[row])
        others = len(own) - int(own.sum())
        if others == 0:
            continue
        wanted = min(k, others)
        kth = np.partition(sure, len(sure) - wanted)[len(sure) - wanted]
        near = np.flatnonzero((bound >= kth) & ~own)
        near = near[np.argsort(-bound[near], kind="stable")]
        scores = np.empty(0, np.int64)
        while len(scores) < len(near):
            if len(scores) >= wanted and bound[near[len(scores)]] < np.partition(scores, len(scores) - wanted)[len(scores) - wanted]:
                break
            step = near[len(scores):len(scores) + max(64, len(scores))]
            scores = np.append(scores, vectors[step] @ query)
        seen = near[:len(scores)]
        best = np.lexsort((vector_ids[seen], -scores))[:wanted]
        for column, values in zip(found, (np.full(len(best), name), vector_ids[seen[best]], scores[best])):
            column.append(values)
    return tuple(np.concatenate(column) if column else np.empty(0, np.int64) for column in found)


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``id`` and ``vector``, an array of integers below 2^26 or so;
    queries of an id answer once, and vectors with the query's own id don't count.
    Rows with a null id or vector take no part, nor do pairs of different length.
    Other columns are ignored; a query without other vectors has no rows.
    """
    sound = F.col("id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0)
    vectors = vectors.where(sound).select("id", "vector", F.size("vector").alias("dims"))
    queries = queries.where(sound).groupBy("id").agg(F.min("vector").alias("vector")).withColumn("dims", F.size("vector"))
    blocks = max(1, -(-vectors.count() // VECTOR_BLOCK))
    groups = max(1, -(-queries.count() // QUERY_BLOCK))

    def dealt(rows: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return table.column("id").to_numpy(), flat.reshape(table.num_rows, -1)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = (np.empty(0, np.int64),) * 3
        if left.num_rows and right.num_rows:
            (query_ids, q), (vector_ids, v) = matrix(left), matrix(right)
            found = top_in_block(q, v, query_ids, vector_ids, k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), (pa.array(c, pa.int64()) for c in found))))

    keys = ["dims", "query_block", "vector_block"]
    found = (dealt(queries, "query_block", groups, "vector_block", blocks).groupBy(*keys)
             .cogroup(dealt(vectors, "vector_block", blocks, "query_block", groups).groupBy(*keys))
             .applyInArrow(search, _FOUND))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best matches among all embeddings for every embedding whose id is a multiple of 20."""
    rows = materialize(read_table(spark, base_dir, "embeddings").select(
        F.col("vec_id").alias("id"), whole_components(F.col("embedding")).alias("vector")), "whole_vectors")
    return exact_top_k(rows, rows.where(F.col("id") % QUERY_EVERY == 0))
