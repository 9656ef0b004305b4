"""Assign rows to shards by a weighted hash tree of regions, racks and shards.

At each level every child draws ``-ln(u) / weight`` from a hash of the key and
its own name, and the least draw wins.  A changed weight therefore moves rows
only to or from that child, and rows below other nodes stay where they are.  New
shards open a subtree of their own, so that they take rows and move no others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuzzframe.operators.ordering import hash_buckets, running_sums
from fuzzframe.session import materialize
from fuzzframe.sources.tables import read_table

SHARDS = 16


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree; the weight of a rack or region is the sum of its shards' weights."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0


def even_tree(shards: int, racks: int = 2, per_rack: int = 2) -> list[Shard]:
    """Shards 0 to ``shards`` - 1 of weight 1, ``per_rack`` in a rack and ``racks`` in a region."""
    return [Shard(f"region{n // (racks * per_rack)}", f"rack{n // per_rack}", n) for n in range(shards)]


def _draw(key: Column, weights: dict) -> Column:
    """The child that wins the weighted draw for ``key``."""
    draws = []
    for name, weight in weights.items():
        if weight > 0:
            uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(str(name))), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
            draws.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("draw"), F.lit(name).alias("name")))
    return F.array_min(F.array(*draws))["name"]


def tree_shard(key: Column, tree: list[Shard]) -> Column:
    """The shard of ``key``: one draw among the regions, one among the region's racks, one among the rack's shards.

    All null keys share one shard.  Shards of weight 0 get no rows.
    """
    if not any(leaf.weight > 0 for leaf in tree):
        raise ValueError("no shard has a positive weight")

    def pick(leaves: list[Shard], levels: tuple[str, ...]) -> Column:
        weights: dict = {}
        for leaf in leaves:
            name = getattr(leaf, levels[0])
            weights[name] = weights.get(name, 0.0) + leaf.weight
        alive = [name for name, weight in weights.items() if weight > 0]
        if len(levels) == 1:
            return _draw(key, weights) if len(alive) > 1 else F.lit(alive[0])
        below = {name: pick([x for x in leaves if getattr(x, levels[0]) == name], levels[1:]) for name in alive}
        if len(alive) == 1:
            return below[alive[0]]
        return F.element_at(F.transform(F.array(_draw(key, weights)), lambda won: _choose(won, below)), 1)

    return pick(tree, ("region", "rack", "shard"))


def _choose(won: Column, below: dict[str, Column]) -> Column:
    """The column of the child that ``won`` names."""
    chosen = None
    for name, column in below.items():
        chosen = F.when(won == name, column) if chosen is None else chosen.when(won == name, column)
    return chosen


def shard_slots(rows: DataFrame, key_col: str, tree: list[Shard]) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard from 0 without gaps.

    Every row gets a place, repeated rows and null keys included.  Columns of
    ``rows`` with these two names are replaced.  An empty table stays empty.
    """
    placed = rows.drop("shard", "slot").withColumn("shard", tree_shard(F.col(key_col), tree)).withColumn(
        "_order", F.xxhash64(F.col(key_col), F.lit("slot")))
    numbered = running_sums(materialize(placed, "sharded_rows"), ["shard"], "_order", [], descending=False,
                            bucket=hash_buckets("_order"), written=True)
    return numbered.withColumnRenamed("_index", "slot").drop("_order")


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place all documents in 16 shards by their ids, and say where each would be with a seventeenth."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    tree = even_tree(SHARDS)
    grown = tree + [Shard("added", "added", SHARDS)]
    return shard_slots(rows.withColumn("grown_shard", tree_shard(F.col("doc_id"), grown)), "doc_id", tree).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"), F.col("grown_shard").cast("int").alias("grown_shard"))
