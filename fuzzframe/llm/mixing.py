"""Mix sources to target weights by weighted sampling without replacement.

Every source gets a word budget.  Whole epochs of the source come first; the
rest of the budget is drawn by the exponential keys of Efraimidis and Spirakis:
each document draws ``-ln(u) / quality``, and documents are taken in ascending
order of their keys until their words fill the budget.  Documents of higher
quality so tend to come first.  The document at the edge counts with the words
that still fit, so that every source meets its budget.  Where texts are written, it is
taken whole or left out, whichever comes nearer to the budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuzzframe.operators.ordering import running_sums
from fuzzframe.session import materialize
from fuzzframe.sources.tables import read_table

SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_EPOCHS = 2.0
WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 1024


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(docs: DataFrame, source_col: str, size_col: str, weights: Sequence[float] = SOURCE_WEIGHTS,
                   share: float = SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """One row per source with its size and its target in words.

    ``weights`` repeat over the sources in code point order, null last.  Together
    the targets come to ``share`` of all words.  None exceeds ``max_epochs`` times
    its source; what such a source leaves is shared by weight among the others.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = Window.orderBy("full_at", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(size_col).cast("double").alias("source_size"))
    ranked = sizes.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weighed = ranked.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                       ((F.col("source_no") - 1) % len(weights) + 1).cast("int")))
    # Words per unit of weight at which a source is full.  The common level is the highest
    # that the sources still open allow once all fuller ones have been given their limit.
    full = weighed.withColumn("limit", F.col("source_size") * max_epochs).withColumn("full_at", F.col("limit") / F.col("weight"))
    given = F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    used = F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    level = (F.sum("source_size").over(everything) * share - given) / (F.sum("weight").over(everything) - used)
    return full.withColumn("level", level).select(
        "source", "source_no", F.col("source_size").cast("long").alias("source_size"),
        F.least("limit", F.max("level").over(everything) * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, id_col: str, source_col: str, size_col: str, quality_col: str, seed: int = 17,
                **targets: object) -> DataFrame:
    """Add how much of each document the mix takes: ``epochs`` whole copies and ``extra`` words of one more.

    ``source_size`` and ``target`` describe the document's source.  ``quality_col``
    must be positive; null counts as 1.  A null source is a source of its own,
    documents without words are never taken, and repeated rows each count.  The
    result depends on the rows and ``seed`` alone.  ``targets`` go to
    ``source_targets``.
    """
    plan = materialize(source_targets(docs, source_col, size_col, **targets), "source_targets")
    plan = plan.select(F.col("source").alias("_source"), F.col("source_no").alias("_source_no"), "source_size", "target")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(size_col)), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
    key = -F.log(uniform) / F.coalesce(F.col(quality_col), F.lit(1.0))
    rows = (docs.drop("source_size", "target", "epochs", "extra").join(plan, F.col(source_col).eqNullSafe(F.col("_source")))
            .withColumn("_key", key).withColumn("_words", F.col(size_col)))
    bucket = F.floor((1 - F.exp(-F.col("_key"))) * BUCKETS).cast("int")
    ordered = running_sums(rows, ["_source_no"], "_key", ["_words"], descending=False, tiebreak=[id_col],
                           bucket=bucket, written=True)
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    rest = F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")
    before = F.col("cum__words") - F.col("_words")
    return (ordered.withColumn("epochs", epochs.cast("int"))
            .withColumn("extra", F.greatest(F.lit(0), F.least(F.col("_words"), rest - before)).cast("long"))
            .drop("_source", "_source_no", "_key", "_words", "_index", "cum__words"))


def with_quality(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``quality_weight``: 1.5 for documents marked good, 0.5 for bad ones, 1 for those without a mark."""
    marks = labels.where("quality is not null").groupBy("doc_id").agg((F.avg("quality") + 0.5).alias("quality_weight"))
    return rows.join(marks, "doc_id", "left").fillna(1.0, ["quality_weight"])


def mixed_documents(docs: DataFrame, quality: Column) -> DataFrame:
    """The mix itself: each document as often as it is taken, whole and with all its columns.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``quality`` is the weight of a row, positive or null (counts as 1).
    Documents without words are left out, a null source is a source of its own, and repeated rows each count.
    An empty table gives no rows.
    """
    # The row travels as one column, so that its names can't clash with those of the mix.
    sized = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", word_count(F.col("text")).alias("size"), quality.alias("quality"))
    taken = mix_sources(materialize(sized, "sized_documents"), "doc_id", "source", "size", "quality")
    copies = F.col("epochs") + (2 * F.col("extra") >= F.col("size")).cast("int")
    return taken.where("size > 0").select("row", F.explode(F.array_repeat(F.lit(0), copies))).select("row.*")


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, at 150% of the corpus."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    rows = materialize(with_quality(docs, read_table(spark, base_dir, "labels")), "document_sizes")
    return mix_sources(rows, "doc_id", "source", "size", "quality_weight").select(
        "doc_id", "size", "source_size", "target", (F.col("epochs") * F.col("size") + F.col("extra")).alias("taken"))
