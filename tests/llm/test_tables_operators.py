"""Sharding, mixing, vector search and preference formatting on small rows made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from fuzzframe.llm import mixing, preferences, sharding, vector_search


def test_a_new_shard_only_takes_rows(spark):
    rows = spark.range(4000).select(F.when(F.col("id") > 5, F.col("id")).alias("key"), F.lit("x").alias("slot"))
    tree = sharding.even_tree(16)
    grown = sharding.tree_shard(F.col("key"), [*tree, sharding.Shard("new", "new", 16)])
    pdf = sharding.shard_slots(rows.withColumn("grown", grown), "key", tree).toPandas()
    assert set(pdf[pdf["shard"] != pdf.grown].grown) == {16}
    assert all(sorted(own) == list(range(len(own))) for _, own in pdf.groupby("shard").slot)
    assert pdf["shard"].nunique() == 16 and len(pdf) == 4000
    assert sharding.shard_slots(rows.limit(0), "key", tree).count() == 0


def test_a_changed_weight_moves_rows_within_changed_subtrees(spark):
    tree = sharding.even_tree(8)
    heavier = [sharding.Shard(s.region, s.rack, s.shard, 3.0 if s.shard == 0 else 1.0) for s in tree]
    pdf = spark.range(3000).select(sharding.tree_shard(F.col("id"), tree).alias("a"), sharding.tree_shard(F.col("id"), heavier).alias("b")).toPandas()
    moved = pdf[pdf.a != pdf.b]
    assert len(moved) and set(moved.b) <= {0, 1, 2, 3}  # the region of shard 0


def test_sources_meet_their_targets(spark):
    sizes = {"a": [5] * 10, "b": [100, 1, 7] * 30, None: [3] * 400, "empty": [0]}
    rows = [(n, s, size, None) for s, all_sizes in sizes.items() for n, size in enumerate(all_sizes)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, quality double")
    pdf = mixing.mix_sources(docs, "doc_id", "source", "size", "quality").withColumn(
        "taken", F.col("epochs") * F.col("size") + F.col("extra")).fillna("null", ["source"]).toPandas()
    assert (pdf.taken <= 2 * pdf["size"]).all() and len(pdf) == len(rows)
    per = pdf.groupby("source").agg(taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert (abs(per.taken - per.target) <= 1).all() and (per.target <= 2 * per["size"]).all()
    assert abs(per.target.sum() - 1.5 * per["size"].sum()) < 1e-6


def test_mixed_documents_are_whole_and_meet_the_targets(spark):
    rows = [(n, "w\n" * (n % 7 + 1), "s" + str(n % 2), "x", n) for n in range(60)] + [(60, None, "s0", "x", 60), (None, "w w", None, "x", 61)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string, quality_weight int")  # names used by the mix
    mixed = mixing.mixed_documents(docs, F.when(F.col("doc_id") > 5, F.lit(0.5)))
    assert mixed.columns == docs.columns
    taken = [tuple(r) for r in mixed.collect()]
    assert set(taken) <= set(rows) and max(map(taken.count, taken)) <= 2
    words = {s: sum(len((r[1] or "").split()) for r in rows if r[2] == s) for s in ("s0", "s1", None)}
    targets = {r.source: r.target for r in mixing.source_targets(docs.withColumn("n", mixing.word_count(F.col("text"))), "source", "n").collect()}
    assert set(words) == set(targets)
    for source, target in targets.items():
        assert abs(sum(len(r[1].split()) for r in taken if r[2] == source) - target) <= 3.5 + 1  # half the longest text
    assert mixing.mixed_documents(docs.limit(0), F.lit(1.0)).count() == 0


def test_vector_search_matches_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = [[float(x) for x in v] for v in draw.normal(0, 0.3, (300, 12))]
    vectors[40:60] = [vectors[40]] * 20
    rows = list(enumerate(vectors)) + [(900, None), (901, [float("nan")] * 12), (902, [None] * 12), (903, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "id long, embedding array<double>").select("id", vector_search.whole_components(F.col("embedding")).alias("vector"))
    found = vector_search.exact_top_k(df, df.where("id % 20 = 0"), 7).toPandas()
    whole = np.floor(64 * np.array(vectors)).astype(int)
    for query in range(0, 300, 20):
        scores = whole @ whole[query]
        best = [n for n in np.lexsort((np.arange(300), -scores)) if n != query][:7]
        own = found[found.query_id == query].sort_values("rank")
        assert list(own.vec_id) == best and list(own.score) == list(scores[best])
    assert set(found.query_id) == set(range(0, 300, 20))


def test_the_shared_turns_become_the_prompt(spark):
    same = [(0, "user", "hi"), (1, "assistant", "yes?")]
    turns = [(1, side, *t) for side, last in (("chosen", "good"), ("rejected", "bad")) for t in [*same, (2, "user", "go"), (3, "assistant", last)]]
    turns += [(2, side, *t) for side in ("chosen", "rejected") for t in same] + [(3, "chosen", 0, None, None), (None, "chosen", 0, "user", "x")]
    rows = {r.pair_id: r for r in preferences.format_preferences(spark.createDataFrame(
        turns, "pair_id long, side string, turn long, role string, text string")).collect()}
    assert rows[1].shared_turns == 3 and rows[1].prompt == "<|user|>\nhi<|end|>\n<|assistant|>\nyes?<|end|>\n<|user|>\ngo<|end|>\n"
    assert [tuple(s) for s in rows[1].chosen] == [("<|assistant|>\n", False), ("good<|end|>\n", True)]
    assert [tuple(s) for s in rows[1].rejected] == [("<|assistant|>\n", False), ("bad<|end|>\n", True)]
    assert rows[2].shared_turns == 2 and rows[2].chosen == [] and rows[3].rejected == [] and set(rows) == {1, 2, 3}
