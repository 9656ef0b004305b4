"""Fingerprints of documents from spot signatures, in DataFrame functions only.

Common words mark spots in a text, and so does its start.  Where one or more of
them are followed by content words, the last of them and the next two content words form a
signature.  The set of a text's signatures is its fingerprint: running prose has
many, while menus and other boilerplate have few.

Two fingerprints are compared by Jaccard similarity.  The sizes of the sets
alone bound it, so pairs whose sizes lie too far apart are settled without
looking at the signatures.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuzzframe.operators.ordering import ordered_buckets
from fuzzframe.sources.tables import read_table

#: Common words of English, German, French and Spanish, and marks that stand alone between words.
ANCHORS = """
a an and are as at be by for from in is it of on or that the this to was with
am auf das dem den der des die ein eine für im ist mit sich und von zu
au de des du elle en est et il la le les par pas pour que qui sur un une
al como con del el es las lo los no para por se su una y
| - – — · • /
""".split()

MARKS = ".,;:!?¡¿\"'()[]{}<>#$%&*=+_~^«»„“”‘’…"
BUCKETS = 1024


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def signatures(text: Column) -> Column:
    """The distinct signature hashes of a text in ascending order.

    A text without any has one signature, that of all its words; null counts as empty.
    """
    plain = F.translate(F.lower(F.coalesce(text, F.lit(""))), MARKS, "")
    words = F.filter(F.split(plain, r"\s+"), lambda w: w != "")

    def content(words: Column) -> Column:
        spots = F.zip_with(words, F.concat(F.array(F.lit("")), words), lambda w, before: F.struct(
            w.alias("word"), F.when(before.isin(["", *ANCHORS]), before).alias("spot")))
        return F.filter(spots, lambda s: s["word"].isNotNull() & ~s["word"].isin(ANCHORS))

    def chains(content: Column) -> Column:
        following = F.slice(content, F.lit(2), F.greatest(F.size(content), F.lit(1)))
        return F.zip_with(content, following, lambda a, b: F.when(
            a["spot"].isNotNull() & b.isNotNull(), F.hash(a["spot"], a["word"], b["word"])))

    found = _let(words, lambda w: F.concat(
        F.array_compact(_let(content(w), chains)), F.array(F.when(F.lit(False), F.lit(0)))))
    return F.array_sort(F.array_distinct(_let(F.array_compact(found), lambda s: F.when(
        F.size(s) > 0, s).otherwise(F.array(F.hash(plain))))))


def fingerprint(signatures: Column) -> Column:
    """A signature set as text: hexadecimal numbers in order, separated by spaces."""
    return F.array_join(F.transform(signatures, lambda s: F.hex(s.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))), " ")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; 0 without comparing them if their sizes keep it below ``least``."""
    smaller, larger = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return F.when(smaller < larger * least, 0.0).otherwise(common / (smaller + larger - common))


def with_next(docs: DataFrame, id_col: str, columns: dict[str, str]) -> DataFrame:
    """Add columns of the next row in ascending order of ``id_col``; the first row follows the last.

    ``columns`` maps existing to new names.  Null ids come first; rows of one id are
    ordered by the columns.  The order is cut into ranges, and each range also gets a
    copy of the row after it, so that no task sees more than one range at a time.
    """
    keyed = docs.withColumn("_key", F.coalesce(F.col(id_col).cast("long"), F.lit(-2**63)))
    ranged = ordered_buckets(keyed, "_key", BUCKETS)
    firsts = ranged.groupBy("_bucket").agg(F.min("_key").alias("_first"))
    order = Window.orderBy("_bucket")
    last = F.max("_bucket").over(Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    guards = firsts.select(F.col("_first"), F.coalesce(F.lag("_bucket").over(order), last).alias("_to"))
    # One row for each range, of which there are at most BUCKETS.
    extra = ranged.join(F.broadcast(guards), F.col("_key") == F.col("_first")).withColumn("_bucket", F.col("_to")).drop("_first", "_to")
    rows = ranged.withColumn("_guard", F.lit(False)).unionByName(extra.withColumn("_guard", F.lit(True)))
    inside = Window.partitionBy("_bucket").orderBy("_guard", "_key", *columns)
    return rows.select("*", *[F.lead(old).over(inside).alias(new) for old, new in columns.items()]).where("not _guard").drop(
        "_key", "_bucket", "_guard")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and a version whose last quarter comes from the start of the next document.

    Takes ``doc_id`` and ``text``; a null text is empty.  Gives the likeness of the
    fingerprint to that of the edited text and to the next document's.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("own", signatures(F.col("text")))
    paired = with_next(rows, "doc_id", {"text": "next_text", "own": "next_own"})
    length = F.char_length("text")
    cut = F.floor(length / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - cut), F.substring("next_text", F.lit(1), cut))
    changed = paired.select("doc_id", length.cast("long").alias("n_chars"), "own", "next_own", edited.alias("edited"))
    marked = changed.withColumn("edited_own", signatures(F.col("edited")))
    return marked.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("edited_own")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited_own")).alias("near_edited"), likeness(F.col("own"), F.col("next_own")).alias("near_next"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited version and to the next document."""
    return edited_fingerprints(read_table(spark, base_dir, "documents"))
