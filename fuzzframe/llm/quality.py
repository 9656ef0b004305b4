"""A document quality classifier: a linear support vector machine on naive Bayes features.

The features of a text are indicators of its character 3-grams, and of word
n-grams that repeat one word.  Each indicator is scaled by the log-ratio of its
counts in the two classes; dual coordinate descent then fits a linear model
with hinge loss.  The score is the logistic function of the margin.

The model is fitted on at most ``FIT_ROWS`` labelled documents, chosen by a hash
of their ids.  Scoring reads every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuzzframe.sources.tables import read_table

FIT_ROWS = 10_000
FEATURE_BITS = 18
THRESHOLD = 0.3
FOLDS = 5
_REPEATS = 3  # the last features stand for one word two, three and four times in a row


def features(text: str | None) -> np.ndarray:
    """The distinct feature numbers of a text; none for a null or empty text."""
    if not text:
        return np.empty(0, np.int64)
    data = np.frombuffer(b" " + text.encode("utf-8", "replace") + b" ", np.uint8).astype(np.uint32)
    grams = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    numbers = np.unique((grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS)).astype(np.int64)
    words = text.split()
    same = bytes(map(eq, words, words[1:]))
    repeats = [(1 << FEATURE_BITS) + n for n in range(_REPEATS) if b"\x01" * (n + 1) in same]
    return np.append(numbers, np.array(repeats, np.int64))


def fit_weights(rows: list[np.ndarray], good: np.ndarray, cost: float = 1.0, epochs: int = 20, seed: int = 5) -> np.ndarray:
    """Weights of all features, and the bias at the end.

    Without rows of both classes there is nothing to tell apart: all weights are 0
    and the bias is 1 for good rows only, -1 for bad rows only, 0 for none.
    """
    size = (1 << FEATURE_BITS) + _REPEATS
    weights = np.zeros(size + 1)
    if good.all() or not good.any():
        weights[-1] = 0.0 if len(good) == 0 else 1.0 if good.all() else -1.0
        return weights
    counts = [1.0 + np.bincount(np.concatenate([r for r, g in zip(rows, good) if g == side]), minlength=size)
              for side in (True, False)]
    ratio = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    scaled = [np.append(ratio[r] / np.sqrt(max(1, len(r))), 1.0) for r in rows]
    places = [np.append(r, size) for r in rows]
    norms, signs, alpha = [float(x @ x) for x in scaled], np.where(good, 1.0, -1.0), np.zeros(len(rows))
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            slope = signs[i] * float(weights[places[i]] @ scaled[i]) - 1.0
            new = min(max(alpha[i] - slope / norms[i], 0.0), cost)
            if new != alpha[i]:
                weights[places[i]] += (new - alpha[i]) * signs[i] * scaled[i]
                alpha[i] = new
    weights[:-1] *= ratio
    return weights


def fit_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> np.ndarray:
    """Fit the model on the documents that ``labels`` marks in ``quality``, 1 for good and 0 for bad.

    Rows whose id falls in the held-out fold are never used.  Repeated labels of a
    document are averaged.  The sample has at most ``fit_rows`` documents, so that
    it may be broadcast and one task can fit it.
    """
    marked = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg((F.avg("quality") >= 0.5).alias("good"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows))
    sample = docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id").select("good", "text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["good", "found"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        good, rows = [], []
        for batch in batches:
            good += batch.column(0).to_pylist()
            rows += [np.asarray(found.values) for found in batch.column(1)]
        weights = fit_weights(rows, np.array(good, bool)).astype("<f4").tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([weights], pa.binary())], names=["weights"])

    model = sample.mapInArrow(extract, "good boolean, found array<long>").repartition(1).mapInArrow(fit, "weights binary")
    fitted = model.collect()
    return np.frombuffer(bytes(fitted[0][0]), "<f4") if fitted else fit_weights([], np.empty(0, bool)).astype("<f4")


def quality_score(weights: np.ndarray, text: Column) -> Column:
    """The score of a text from 0 to 1; a null or empty text is scored by the bias alone."""

    def score(texts: pd.Series) -> pd.Series:
        margins = []
        for value in texts:
            found = features(value)
            margins.append(float(weights[found].sum()) / max(1.0, len(found)) ** 0.5 + float(weights[-1]))
        return pd.Series(1.0 / (1.0 + np.exp(-2.0 * np.clip(np.array(margins, float), -30, 30))))

    return F.pandas_udf(score, "double")(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold that is kept for measuring the model."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % FOLDS == 0


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document and whether it passes the threshold."""
    docs = read_table(spark, base_dir, "documents")
    weights = fit_quality(docs, read_table(spark, base_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(weights, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
