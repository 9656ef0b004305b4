"""Near-duplicate documents by MinHash signatures, and the groups that their links form.

1. Every text becomes the set of its word shingles and a signature: the minima of many
   universal hash functions over the set.  Texts of equal words are one node from here on.
2. The signature is cut into bands.  In each bucket of texts with an equal band, every text is
   compared with the bucket's first one: by signature, then on the full sets.
3. Connected components join the links found.  Most buckets are settled by this, however large.
   In the others, texts of different components are compared with each other, in blocks.
4. Connected components of all links give each document the smallest id that it reaches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuzzframe.llm.components import connected_components
from fuzzframe.llm.ngram_join import choose_bands, ngrams, similar_pairs
from fuzzframe.session import materialize
from fuzzframe.sources.tables import read_table

SHINGLE = 5
PERCENT = 85
RECALL = 0.9995
MAX_HASHES = 120

#: Pairs go on to the full check if their signatures look at most so many standard deviations less similar than asked for.
SLACK = 5

BLOCK_SHINGLES = 100_000
HELD_WORDS = 500_000


class _WordHashes(dict):
    """Word in UTF-8 -> 64-bit hash."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, text: bytes | None) -> np.ndarray:
        """The hashes of the words between ASCII white space, with A to Z in lower case."""
        if len(self) > HELD_WORDS:
            self.clear()
        words = (text or b"").lower().split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def signatures(sets: list[np.ndarray], hashes: int) -> np.ndarray:
    """One row per set with the minima of ``hashes`` multiply-shift hash functions; no set may be empty."""
    draws = np.random.default_rng(23).integers(0, 2**63, (hashes, 2), np.uint64)
    values, starts = np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets[:-1]])
    out = np.empty((len(sets), hashes), np.uint32)
    for k, (a, b) in enumerate(draws):
        out[:, k] = np.minimum.reduceat(((values * (a | np.uint64(1)) + b) >> np.uint64(32)).astype(np.uint32), starts)
    return out


def least_reached(linked: np.ndarray, names: np.ndarray) -> np.ndarray:
    """The smallest name that each row of a symmetric link matrix reaches over links."""
    ends = np.argwhere(linked)
    best = names.copy()
    while True:
        before = best.copy()
        np.minimum.at(best, ends[:, 0], before[ends[:, 1]])
        if np.array_equal(best, before):
            return best


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT,
                     shingle: int = SHINGLE, recall: float = RECALL) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if they share at least ``percent`` percent of the distinct shingles
    that either has.  A text of fewer words than a shingle is one shingle; one without words (null
    and empty ones too) has none and no links.  ``component_id`` is the smallest id that a document reaches over
    links, its own included, and ``kept`` tells whether that is its own.  Rows with a null id have no links, a null ``component_id``,
    and are kept.  Rows that repeat an id are compared each by its own text.  An empty table gives no rows.
    """
    bands, rows = choose_bands(percent / 100, recall, MAX_HASHES)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for batch in batches:
            for begin in range(0, batch.num_rows, 64):
                part = batch.slice(begin, 64)
                words = [known.of(text) for text in part.column(1).cast(pa.binary()).to_pylist()]
                sets = [np.unique(ngrams(w, shingle)) for w in words]
                filled = [s for s in sets if len(s)]
                minima = signatures(filled, bands * rows) if filled else ()
                keys = iter([[xxhash.xxh3_64_intdigest(m[b * rows:(b + 1) * rows].tobytes(), b) - 2**63 for b in range(bands)] for m in minima])
                marks = iter([m.tobytes() for m in minima])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([xxhash.xxh3_64_intdigest(w.tobytes()) - 2**63 if len(w) else None for w in words], pa.int64()),
                     pa.array(map(len, sets), pa.int64()), pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
                     pa.array([next(marks) if len(s) else None for s in sets], pa.binary())],
                    names=["doc_id", "node", "n_shingles", "bands", "minima"])

    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    signed = materialize(chosen.mapInArrow(sign, "doc_id long, node long, n_shingles long, bands array<long>, minima binary"), "minhash_signatures")
    nodes = signed.where("node is not null and doc_id is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"), F.first("minima").alias("minima"))
    nodes = materialize(nodes, "minhash_nodes")

    banded = nodes.select("node", F.explode("bands").alias("band"))
    met = banded.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last").drop("last")
    buckets = materialize(banded.join(met, "band"), "minhash_buckets")
    sets = materialize(_shingle_sets(chosen, nodes.join(buckets.select("node").distinct(), "node"), shingle), "shingle_sets")

    stars = _linked(buckets.where("node <> first").select("node", "first").distinct(), nodes, sets, percent, bands * rows)
    stars = materialize(stars, "minhash_links")
    joined = connected_components(stars)
    others = materialize(_links_across(buckets, joined, sets, percent), "minhash_links")
    reached = joined if others.isEmpty() else connected_components(stars.unionByName(others))

    known = nodes.select("node", "first_id").join(reached, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    told = known.join(least, "component").select("node", "component_id")
    own = F.col("doc_id").isNull() | F.col("node").isNull()
    component = F.when(own, F.col("doc_id")).otherwise(F.col("component_id"))
    return signed.select("doc_id", "node", "n_shingles").join(told, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def _shingle_sets(docs: DataFrame, nodes: DataFrame, shingle: int) -> DataFrame:
    """The full sets of ``nodes`` (``node``, ``grams``), read from the first document of each."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                found = {}
                for node, text in zip(part.column(0).to_pylist(), part.column(1).cast(pa.binary()).to_pylist()):
                    words = known.of(text)
                    # Another row may have the same id but another text.
                    if len(words) and xxhash.xxh3_64_intdigest(words.tobytes()) - 2**63 == node:
                        found[node] = np.unique(ngrams(words, shingle)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(found.values(), pa.list_(pa.int64()))], names=["node", "grams"])

    return (docs.join(nodes.select("node", "first_id").hint("merge"), F.col("doc_id") == F.col("first_id")).select("node", "text")
            .mapInArrow(gather, "node long, grams array<long>").dropDuplicates(["node"]))


def _linked(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int, hashes: int) -> DataFrame:
    """The pairs (``node``, ``first``) that are similar enough, as edges ``a`` and ``b``."""
    share = percent / 100
    least = hashes * (share - SLACK * math.sqrt(share * (1 - share) / hashes))

    def agree(left: pa.Array, right: pa.Array) -> np.ndarray:
        a, b = (np.frombuffer(b"".join(c.to_pylist()), np.uint32).reshape(-1, hashes) for c in (left, right))
        return (a == b).sum(axis=1) >= least

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.select(["node", "first"]).filter(pa.array(agree(batch.column("minima"), batch.column("first_minima"))))

    minima = nodes.select("node", "minima")
    likely = (pairs.join(minima.hint("merge"), "node").join(minima.select(F.col("node").alias("first"), F.col("minima").alias("first_minima")).hint("merge"), "first")
              .select("node", "first", "minima", "first_minima").mapInArrow(compare, "node long, first long"))
    both = likely.join(sets.hint("merge"), "node").join(sets.select(F.col("node").alias("first"), F.col("grams").alias("first_grams")).hint("merge"), "first")
    common = F.size(F.array_intersect("grams", "first_grams"))
    union = F.size("grams") + F.size("first_grams") - common
    return both.where(100 * common >= percent * union).select(F.col("node").alias("a"), F.col("first").alias("b"))


def _links_across(buckets: DataFrame, joined: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between texts that share a bucket but no component yet, as edges ``a`` and ``b``."""
    members = buckets.select("band", "node").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n"),
                                        F.bit_xor(F.xxhash64("node")).alias("who")).where("low < high")
    # Texts that meet in several bands are compared once.
    open_buckets = mixed.groupBy("n", "who").agg(F.min("band").alias("band")).select("band")
    rows = members.join(open_buckets, "band").join(sets.hint("merge"), "node").withColumn("size", F.size("grams"))
    rows = materialize(rows, "open_buckets")
    totals = rows.groupBy("band").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("parts"))
    tasks = max(1, (rows.agg(F.sum("size")).first()[0] or 0) // BLOCK_SHINGLES)
    # A bucket of one block shares a task with others; each pair of blocks of a larger one is a task.
    small = F.col("parts") == 1
    dealt = (rows.join(totals, "band").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("task", F.when(small, F.pmod(F.xxhash64("band"), F.lit(tasks))).otherwise(F.col("band")))
             .withColumn("low", F.when(small, -1).otherwise(F.least("part", "other"))).withColumn("high", F.greatest("part", "other")))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("band")
        band, node, component = (table.column(c).to_numpy() for c in ("band", "node", "component"))
        grams, found = table.column("grams").combine_chunks(), []
        for rows in np.split(np.arange(len(band)), np.flatnonzero(np.diff(band)) + 1):
            if len(rows) > 1 and (component[rows] != component[rows[0]]).any():
                linked = similar_pairs([grams[int(r)].values.to_numpy().view(np.uint64) for r in rows], percent / 100)
                least = least_reached(linked & (component[rows][:, None] != component[rows]), node[rows])
                found.append(np.column_stack([node[rows], least])[least < node[rows]])
        edges = np.concatenate(found) if found else np.empty((0, 2), np.int64)
        return pa.table({"a": pa.array(edges[:, 0], pa.int64()), "b": pa.array(edges[:, 1], pa.int64())})

    return dealt.select("task", "low", "high", "band", "node", "component", "grams").groupBy("task", "low", "high").applyInArrow(compare, "a long, b long")


def document_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and which one of each group stays."""
    return duplicate_groups(read_table(spark, base_dir, "documents"))
