"""The corpus pipeline on small rows made up for the tests."""

from __future__ import annotations

import random
import uuid

import corpus_pipeline
from fuzzframe.session import shared_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def prose(seed, words):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeilnorst", k=draw.randint(2, 9))) for _ in range(words))


def folder_with(spark, rows):
    path = f"{shared_dir(spark)}/{uuid.uuid4().hex}"
    spark.createDataFrame(rows, DOCS).write.parquet(f"{path}/documents.parquet")
    labels = [(r[0], int(len(r[1] or "") > 20)) for r in rows if r[0] is not None]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_pipeline_keeps_one_copy_of_clean_documents(spark):
    rows = [(n, f"{prose(n, 30)}\n{prose(1000 + n, 60)}", "en", f"s{n % 2}", 1) for n in range(40)]
    copies = [(n + 100, rows[n][1], "en", "s0", 1) for n in range(5)]
    near = [(n + 200, rows[n][1].replace(rows[n][1].split()[40], "changed"), "en", "s1", 1) for n in range(5, 10)]
    odd = [(300, None, None, None, None), (301, "", "en", "s0", 0), (302, "short", None, None, 5), (303, prose(7, 9000), "en", "s0", 1), (303, prose(7, 9000), "en", "s0", 1)]
    stages = dict(corpus_pipeline.STAGES)
    path = folder_with(spark, rows + copies + near + odd)
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for name in ("line dedup", "n-gram Jaccard join"):
        docs = stages[name](spark, docs, path)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    left = {r.doc_id: r.text for r in docs.collect()}
    assert all(left[r[0]] == r[1] for r in rows) and not left.keys() & {r[0] for r in copies + near} and left[303] == odd[3][1]
    pieces = corpus_pipeline.run(spark, path).toPandas()
    assert len(pieces) and set(pieces.doc_id) <= {r[0] for r in rows + odd}
    assert pieces.groupby("sequence_id").length.sum().max() <= 2048


def test_pipeline_of_an_empty_table(spark):
    assert corpus_pipeline.run(spark, folder_with(spark, [])).count() == 0
