"""Near-duplicate documents: an n-gram Jaccard join by MinHash banding.

1. Every text becomes a set of hashed word n-grams and a MinHash signature, cut
   into bands.  ``choose_bands`` picks their number and length for a target recall.
2. Texts of equal words are one node from here on, so copies cost nothing more.
3. Nodes that share a band are gathered into groups, and each pair in a group is
   checked on its full n-gram sets.  Large groups are cut into blocks; every pair
   of blocks is a task of its own.
4. Checked links are counted per document and joined into classes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuzzframe.llm.components import connected_components
from fuzzframe.llm.text_pieces import release_cache, word_hashes
from fuzzframe.session import materialize
from fuzzframe.sources.tables import read_table

NGRAM = 5
SIMILARITY = 0.8
RECALL = 0.999
MAX_HASHES = 100
BLOCK_NGRAMS = 100_000

_MULTIPLIERS = np.random.default_rng(11).integers(1, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows per band: the longest bands with which a pair at ``similarity`` is met with ``recall``."""
    best = (1, 1)
    for rows in range(1, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)) if similarity < 1 else 1
        if bands * rows <= max_hashes:
            best = (bands, rows)
    return best


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def ngrams(words: np.ndarray, n: int = NGRAM) -> np.ndarray:
    """Hashes of the word n-grams in order; a text of fewer words is one n-gram, one without words has none."""
    if len(words) == 0:
        return words
    width = min(n, len(words))
    total = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        total += words[k:len(words) - width + 1 + k] * _MULTIPLIERS[k]
    return _mixed(total)


def band_hashes(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """One row per set, one 64-bit hash per band; no set may be empty."""
    draws = np.random.default_rng(7).integers(0, 2**32, (bands * rows, 2), np.uint64).astype(np.uint32)
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    least = np.stack([np.minimum.reduceat(values * (a | np.uint32(1)) ^ b, starts) for a, b in draws], axis=1)
    out = np.empty((len(sets), bands), np.uint64)
    for band in range(bands):
        part = least[:, band * rows:(band + 1) * rows].astype(np.uint64)
        out[:, band] = _mixed((part * _MULTIPLIERS[:rows]).sum(axis=1, dtype=np.uint64) + np.uint64(band + 1))
    return out


def similar_pairs(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """A matrix that tells which of the sets, each without repeats, have at least this Jaccard similarity."""
    sizes = np.array([len(s) for s in sets], np.float64)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(int))
    _, number, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[number] > 1
    owner, number = owner[shared], np.unique(number[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(number, kind="stable")
    owner, number = owner[order], number[order]
    width = max(64, 4_000_000 // len(sets))
    for first in range(0, int(number[-1]) + 1 if len(number) else 0, width):
        begin, end = np.searchsorted(number, [first, first + width])
        part = np.zeros((len(sets), min(width, int(number[-1]) + 1 - first)), np.float32)
        part[owner[begin:end], number[begin:end] - first] = 1
        common += part @ part.T
    similar = common >= similarity * (sizes[:, None] + sizes - common) - 1e-6
    np.fill_diagonal(similar, False)
    return similar


def _least_reachable(linked: np.ndarray, names: np.ndarray) -> np.ndarray:
    """The smallest name that each row of a link matrix reaches."""
    while True:
        best = np.minimum(names, np.where(linked, names, np.iinfo(np.int64).max).min(axis=1))
        if np.array_equal(best, names):
            return names
        names = best


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY,
                    ngram: int = NGRAM, recall: float = RECALL) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (the least id it is linked to, directly or through others), ``links``.

    ``links`` counts the other rows whose n-gram set has at least ``similarity`` to
    the document's, copies included.  Words are compared by their letters and
    digits in lower case.  Texts without words (null and empty ones too) and rows
    with a null id have no links and are their own class.  Repeated ids are rows of
    their own.  Other columns are ignored; an empty table gives no rows.
    """
    bands, rows = choose_bands(similarity, recall)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        cache = word_hashes()
        for batch in batches:
            for begin in range(0, batch.num_rows, 64):
                part = batch.slice(begin, 64)
                words = [cache.of(text) for text in part.column(1).to_pylist()]
                filled = [w for w in words if len(w)]
                signed = iter(band_hashes([ngrams(w, ngram) for w in filled], bands, rows).view(np.int64) if filled else ())
                keys = [xxhash.xxh3_64_intdigest(w.tobytes()) if len(w) else None for w in words]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([k if k is None else k - 2**63 for k in keys], pa.int64()),
                     pa.array([len(w) for w in words], pa.int64()),
                     pa.array([next(signed) if len(w) else None for w in words], pa.list_(pa.int64()))],
                    names=["doc_id", "node", "words", "bands"])
        release_cache()

    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    signed = materialize(chosen.mapInArrow(sign, "doc_id long, node long, words long, bands array<long>"), "signatures")
    nodes = materialize(signed.where("node is not null and doc_id is not null").groupBy("node", "words", "bands").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "distinct_texts")

    banded = nodes.select("node", F.explode("bands").alias("band"))
    met = banded.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    groups = connected_components(banded.join(met, "band").select(F.col("node").alias("a"), F.col("least").alias("b")))
    members = materialize(nodes.join(groups, nodes["node"] == groups["node"]).select(
        nodes["node"], "component", "words", "first_id", "copies"), "candidates")
    links = materialize(_checked_links(chosen, members, similarity, ngram), "links")

    classes = connected_components(links.select(F.col("node").alias("a"), F.col("label").alias("b")))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    known = (nodes.select("node", "first_id", "copies").join(counted, "node", "left").join(classes, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    # Only nodes with links or copies differ from the rule for the rest, and classes are aggregated before they are joined.
    firsts = known.groupBy("component").agg(F.min("first_id").alias("class_id"))
    told = materialize(known.join(firsts, "component").select(
        "node", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")).where("links > 0"), "classes")
    lone = F.col("doc_id").isNull()
    return signed.select("doc_id", F.when(~lone, F.col("node")).alias("node")).join(told, "node", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).cast("long").alias("links"))


def _checked_links(docs: DataFrame, members: DataFrame, similarity: float, ngram: int) -> DataFrame:
    """Compare all pairs of each group: ``node``, ``label`` (least node linked to it in this task), ``links``."""
    totals = members.groupBy("component").agg(F.sum("words").alias("total"))
    parts = F.ceil(F.col("total") / BLOCK_NGRAMS).cast("int")
    tasks = max(1, (members.agg(F.sum("words")).first()[0] or 0) // BLOCK_NGRAMS)
    dealt = members.join(totals, "component").withColumn("parts", parts).withColumn(
        "part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")).select("first_id", "node", "copies", "component", "parts", "part")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        cache = word_hashes()
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                rows = batch.slice(begin, 256)
                words = [cache.of(text) for text in rows.column(0).to_pylist()]
                # Another row may have the same id but another text.
                own = [xxhash.xxh3_64_intdigest(w.tobytes()) - 2**63 == node for w, node in zip(words, rows.column(1).to_pylist())]
                sets = [np.unique(ngrams(w, ngram)).tobytes() if mine else None for w, mine in zip(words, own)]
                yield pa.RecordBatch.from_arrays([*rows.columns[1:], pa.array(sets, pa.binary())], names=names)
        release_cache()

    names = ["node", "copies", "component", "parts", "part", "grams"]
    # One plan at every size: the candidates grow with the corpus, so they are never broadcast.
    sets = (docs.join(dealt.hint("merge"), docs["doc_id"] == dealt["first_id"]).select("text", *names[:-1])
            .mapInArrow(gather, "node long, copies long, component long, parts int, part int, grams binary").where("grams is not null"))
    # A group of one block shares a task with others; each pair of blocks of a larger group is a task.
    paired = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn(
        "task", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks))).otherwise(F.col("component"))).withColumn(
        "low", F.when(F.col("parts") == 1, -1).otherwise(F.least("part", "other"))).withColumn("high", F.greatest("part", "other"))

    def compare(table: pa.Table) -> pa.Table:
        component, node, part = (table.column(c).to_numpy() for c in ("component", "node", "part"))
        copies, grams = table.column("copies").to_numpy(), table.column("grams")
        across = table.column("low")[0].as_py() not in (-1, table.column("high")[0].as_py())
        order = np.lexsort((node, component))
        fresh = np.append(True, (node[order][1:] != node[order][:-1]) | (component[order][1:] != component[order][:-1]))
        order = order[fresh]
        cuts = np.flatnonzero(np.diff(component[order])) + 1
        found = []
        for rows in np.split(order, cuts):
            if len(rows) > 1:
                linked = similar_pairs([np.frombuffer(grams[int(r)].as_buffer(), np.uint64) for r in rows], similarity)
                if across:
                    linked &= part[rows][:, None] != part[rows]
                some = linked.any(axis=1)
                found.append((node[rows][some], _least_reachable(linked, node[rows])[some], (linked @ copies[rows])[some]))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("node", "label", "links"), (pa.array(c, pa.int64()) for c in columns))))

    return paired.groupBy("task", "low", "high").applyInArrow(compare, "node long, label long, links long")


def keep_first_of_class(docs: DataFrame, **options: object) -> DataFrame:
    """The documents without near duplicates of earlier ones: of each class only the row with the least id stays.

    A row that repeats an id and its text is a copy and goes too; another text under that id stays.
    Rows with a null id and all columns stay as they are.
    """
    kept = near_duplicates(docs, **options).where("doc_id = class_id").select(F.col("doc_id").alias("_kept")).distinct()
    first = docs.join(materialize(kept, "kept_ids"), F.col("doc_id") == F.col("_kept")).drop("_kept").dropDuplicates(["doc_id", "text"])
    return first.unionByName(docs.where("doc_id is null"))


def document_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class and the number of near duplicates of every document."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
