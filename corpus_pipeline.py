"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents that it
keeps; the last returns the pieces of the packed sequences.  ``run`` writes every
stage's result under ``spark.checkpoint.dir`` and reads it again for the next.

Documents without text, empty ones and those with a null id pass the first three stages as
any other: the classifier scores them, and the others find nothing to compare.  Mixing leaves
documents without words out.  Repeated rows are copies of each other.  An empty table gives no pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuzzframe.llm.line_dedup import remove_repeated_lines
from fuzzframe.llm.mixing import mixed_documents
from fuzzframe.llm.ngram_join import keep_first_of_class
from fuzzframe.llm.packing import TOKENIZER, pack_documents
from fuzzframe.llm.quality import THRESHOLD, fit_quality, quality_score
from fuzzframe.llm.text_pieces import tokenizer_path
from fuzzframe.session import materialize
from fuzzframe.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    weights = fit_quality(docs, read_table(spark, base_dir, "labels"))
    return docs.where(quality_score(weights, F.col("text")) >= THRESHOLD)


def remove_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take lines out of the texts that repeat an earlier line."""
    return remove_repeated_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_first_of_class(docs)


def mix_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat and draw documents so that the sources come to their target weights; good ones are likelier to be drawn."""
    weights = fit_quality(docs, read_table(spark, base_dir, "labels"))
    return mixed_documents(docs, F.lit(0.5) + quality_score(weights, F.col("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the token ids of the documents into sequences of 2,048."""
    return pack_documents(docs, tokenizer_path(TOKENIZER))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_lines),
    ("n-gram Jaccard join", remove_near_duplicates),
    ("mixing sources to target weights", mix_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), "pipeline_" + "_".join(name.lower().replace("-", " ").split()))
    return docs
