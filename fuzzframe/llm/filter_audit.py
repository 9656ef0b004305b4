"""Audit text filters: what each one removes, in every order in which they may run.

1. Every text gets a mask with one bit for each filter that it fails.
2. Rows are counted by part and mask, so at most 32 rows a part are left.
3. A mask stands for one wide integer with a 64-bit field for every order and step,
   which is 1 where a document with this mask is removed.  The sum of these integers,
   each times its count, holds the counts of all orders and steps of a part at once.
   A field has room for any row count, so none runs over into the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuzzframe.session import materialize
from fuzzframe.sources.tables import read_table

#: A: few words, B: few different words, C: many capitals, D: symbols, E: the text of an earlier document.
FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
SYMBOLS = b"#$%&*|"
REPEATED = 1 << FILTERS.index("E")

ORDERS = ["".join(order) for order in permutations(FILTERS)]
STEPS = len(FILTERS)
FIELD_BYTES = 8

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_FOLLOWING = bytes(range(0x80, 0xC0))  # bytes of a UTF-8 character after its first

RESULT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def text_mask(text: bytes) -> int:
    """The filters A to D that a UTF-8 text fails, as bits from the lowest."""
    words = text.split()  # bytes are split at ASCII white space only
    letters = len(text) - len(text.translate(None, _CAPITALS))
    return ((len(words) < MIN_WORDS) | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * letters > MAX_CAPITALS_PERCENT * len(text.translate(None, _FOLLOWING))) << 2
            | (len(text.translate(None, SYMBOLS)) < len(text)) << 3)


def packed_steps(mask: int) -> tuple[int, int]:
    """Two wide integers for a mask: fields at which the document is removed, and at which it would be but is gone already."""
    removed = redundant = 0
    for place, order in enumerate(ORDERS):
        failed = [step for step, name in enumerate(order) if mask >> FILTERS.index(name) & 1]
        for n, step in enumerate(failed):
            field = 1 << 8 * FIELD_BYTES * (place * STEPS + step)
            if n:
                redundant |= field
            else:
                removed |= field
    return removed, redundant


def unpack(total: int) -> np.ndarray:
    """The fields of a wide integer: a row for each order, a column for each step."""
    return np.frombuffer(total.to_bytes(len(ORDERS) * STEPS * FIELD_BYTES, "little"), "<i8").reshape(-1, STEPS)


def document_masks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """``doc_id``, ``part`` and ``mask`` of every row.

    A null text counts as empty and a null part as the empty string.  A row fails E if a
    row with a smaller id has the same text.  Rows with a null id have no place in that
    order: they neither fail E nor make others fail it.
    """

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                rows = batch.slice(begin, 500)
                texts = [text or b"" for text in rows.column(2).cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array(map(text_mask, texts), pa.int32()),
                     pa.array([xxhash.xxh3_128_digest(text) for text in texts], pa.binary())], names=["doc_id", "part", "mask", "digest"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                       F.col(text_col).cast("string").alias("text")).mapInArrow(mask, "doc_id long, part string, mask int, digest binary")
    rows = materialize(rows, "text_masks")  # so that the texts are read once
    # The rows of a text meet only in this aggregation, which Spark begins before the shuffle; the join has one row a document.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    repeated = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return rows.join(first, ["doc_id", "digest"], "left").select(
        "doc_id", "part", F.when(repeated, F.col("mask").bitwiseOR(F.lit(REPEATED))).otherwise(F.col("mask")).alias("mask"))


def filter_interactions(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """A row for each part, order of the filters and step, zeros included.

    ``masks`` comes from ``document_masks``; ``labels`` has ``doc_id``, ``quality`` and ``toxic``.  An id
    with several labels is good or toxic if one of them says so.  An empty table gives no rows.
    """

    def sum_part(key: tuple, rows: pa.Table) -> pa.Table:
        removed = redundant = good = toxic = 0
        alone = dict.fromkeys(FILTERS, 0)
        for row in rows.to_pylist():
            gone, later = packed_steps(row["mask"])
            removed += row["n"] * gone
            redundant += row["n"] * later
            good += row["good"] * gone
            toxic += row["toxic"] * gone
            for bit, name in enumerate(FILTERS):
                alone[name] += row["n"] * (row["mask"] == 1 << bit)
        counts = unpack(removed)
        names = np.array([list(order) for order in ORDERS])
        shapley = {name: int(counts[names == name].sum()) for name in FILTERS}
        total = sum(rows.column("n").to_pylist())
        flat = names.ravel().tolist()
        return pa.table({
            "part": pa.array([key[0].as_py()] * len(flat), pa.string()), "filter_order": np.repeat(ORDERS, STEPS).tolist(),
            "step": pa.array(np.tile(np.arange(1, STEPS + 1), len(ORDERS)), pa.int32()),
            "kept": (total - counts.cumsum(axis=1)).ravel(), "removed": counts.ravel(), "redundant": unpack(redundant).ravel(),
            "unique_fails": pa.array([alone[name] for name in flat], pa.int64()), "good_lost": unpack(good).ravel(),
            "toxic_lost": unpack(toxic).ravel(), "shapley": pa.array([shapley[name] for name in flat], pa.int64())})

    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    counts = masks.join(marks, "doc_id", "left").groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    return counts.groupBy("part").applyInArrow(sum_part, RESULT)


def document_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five filters remove from the documents of each language, in each of their 120 orders."""
    return filter_interactions(document_masks(read_table(spark, base_dir, "documents")), read_table(spark, base_dir, "labels"))
