"""Group spelling variants: words that differ by one character, found by pivotal grams.

1. Words are counted over all documents.
2. All two-character grams are ranked from rare to common.  The gram prefix of a word holds
   its three rarest grams.  Of these, two that don't overlap are its pivots, chosen by
   dynamic programming for the smallest total frequency.
3. One edit leaves a pivot whole.  Of two near words, the one whose prefix ends with the rarer
   gram has a pivot that also stands in the other's prefix.
4. That edit lies either after the gram, so that both words begin alike up to its end, or before
   it, so that they end alike.  What remains is cut near its middle, and one half is equal too.
   These parts are the keys by which pivots meet prefixes, so that places are compared by the join itself.
5. The edit distance of the pairs that meet is checked.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuzzframe.session import materialize
from fuzzframe.sources.tables import read_table

WORD = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LENGTH = 5
MIN_COUNT = 3
FORM_FACTOR = 2

#: One word in so many of each document loses a character, which makes variants to find.
DAMAGED = 97

PREFIX_GRAMS = 3
LONGEST_HALF = 4
HELD_WORDS = 300_000

_LOWER = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def damaged_word(word: str, start: int, one_in: int = DAMAGED) -> str:
    """``word`` without one of its characters if the checksum that continues ``start`` with it is a multiple of ``one_in``."""
    value = crc32(word.encode(), start)
    if value % one_in:
        return word
    at = value % len(word)
    return word[:at] + word[at + 1:]


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", one_in: int = DAMAGED,
                min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` for words of at least ``min_length`` characters and ``min_count`` occurrences.

    A word is a run of Latin letters; only A to Z are put in lower case.  Null texts have none.
    In the checksums of ``damaged_word``, a null id counts as an empty string.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], names=["word", "n"])
            held.clear()
            return out

        for batch in batches:
            for begin in range(0, batch.num_rows, 200):
                for doc, text in zip(*(c.to_pylist() for c in batch.slice(begin, 200).columns)):
                    start = crc32(f"{'' if doc is None else doc}:".encode())
                    for run, n in Counter(WORD.findall(text or "")).items():
                        word = damaged_word(run.lower() if run.isascii() else run.translate(_LOWER), start, one_in)
                        if len(word) >= min_length:
                            held[word] += n
                if len(held) > HELD_WORDS:
                    yield flush()
        yield flush()

    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def gram_prefix(word: str, rank: dict[str, tuple[int, int]]) -> tuple[list[int], tuple[int, int], int]:
    """Where the rarest grams of ``word`` begin, where its two pivots do, and the rank of the last gram of the prefix.

    ``rank`` gives each gram its place in the order and its frequency.  All places of the last gram belong to the prefix.
    """
    ranks = [rank[word[i:i + 2]] for i in range(len(word) - 1)]
    last = sorted(ranks)[PREFIX_GRAMS - 1][0]
    places = [i for i, (r, _) in enumerate(ranks) if r <= last]
    # The best single gram up to two characters back, and the best pair so far.
    single, pair, waiting = None, None, []
    for i in places:
        while waiting and waiting[0][1] <= i - 2:
            single = min(single, waiting[0]) if single else waiting[0]
            waiting.pop(0)
        if single:
            found = (single[0] + ranks[i][1], single[1], i)
            pair = min(pair, found) if pair else found
        waiting.append((ranks[i][1], i))
    return places, pair[1:], last


def gram_keys(word: str, at: int) -> list[str]:
    """What ``word`` has in common with any near word in which its gram at ``at`` is whole; at least one of these."""
    keys = []
    for side, own, rest in (("<", word[:at + 2], word[at + 2:]), (">", word[at:], word[:at][::-1])):
        # The other word's rest may be shorter by one, and the cut goes by the shorter one.
        for half in {min(max(len(rest) - 1, 0) // 2, LONGEST_HALF), min(len(rest) // 2, LONGEST_HALF)}:
            if half:
                keys += [f"{side}{own}+{rest[:half]}", f"{side}{own}-{rest[-half:]}"]
            else:
                keys.append(side + own)
    return keys


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs of ``words`` (``word``, ``n``; at least four characters, none twice) at edit distance one: ``word``, ``n``, ``near``, ``near_n``."""
    # There are at most as many grams as pairs of letters: 90 x 90.
    grams = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))).alias("gram"))
    counted = sorted((r["count"], r["gram"]) for r in grams.groupBy("gram").count().collect())
    rank = {gram: (place, n) for place, (n, gram) in enumerate(counted)}

    def list_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 5000):
                rows = batch.slice(begin, 5000)
                taken, keys, pivot, lasts = [], [], [], []
                for row, word in enumerate(rows.column(0).to_pylist()):
                    places, pivots, last = gram_prefix(word, rank)
                    own: dict[str, bool] = {}
                    for at in places:
                        for key in gram_keys(word, at):
                            own[key] = own.get(key, False) or at in pivots
                    taken += [row] * len(own)
                    lasts += [last] * len(own)
                    keys += [xxhash.xxh3_64_intdigest(key) - 2**63 for key in own]
                    pivot += own.values()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array(pivot, pa.bool_()), pa.array(lasts, pa.int32()),
                     *(c.take(pa.array(taken, pa.int32())) for c in rows.columns)], names=["key", "pivot", "last", "word", "n"])

    keys = materialize(words.select("word", "n").mapInArrow(list_keys, "key long, pivot boolean, last int, word string, n long"), "gram_keys")
    own = keys.where("pivot").select("key", "last", "word", "n")
    other = keys.select("key", F.col("last").alias("near_last"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    met = own.hint("merge").join(other, "key").where(
        (F.col("last") <= F.col("near_last")) & (F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
    both = F.array(F.struct("word", "n", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return met.select("word", "n", "near", "near_n").distinct().select(F.inline(both)).distinct()


def spelling_forms(words: DataFrame, factor: int = FORM_FACTOR) -> DataFrame:
    """Every row of ``words`` (``word``, ``n``) with its ``form``, ``root``, ``n_near`` and ``form_n``.

    The form is the most frequent near word (ties: the smallest in code-point order) if it
    occurs at least ``factor`` times as often as the word.  The root is the last form reached from
    form to form, or the word itself.  An empty table gives no rows.
    """
    words = materialize(words, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    enough = -F.col("best.less") >= factor * F.col("n")
    found = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, F.col("best.near")).alias("form"),
        F.when(enough, -F.col("best.less")).alias("form_n")), "forms")

    # Each step doubles the way that a word has gone; frequencies double with each form, so ways are short.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        roots = stepped.drop("next")
        if stepped.where("next is not null").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """The spelling variants among the words of all documents."""
    return spelling_forms(count_words(read_table(spark, base_dir, "documents")))
