"""Packing, token files, line dedup, near duplicates, fingerprints and quality on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import uuid
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from fuzzframe.llm import ngram_join, packing, quality, spot_signatures, token_files
from fuzzframe.llm.range_coder import MAX_ID, decode_block, encode_block
from fuzzframe.llm.text_pieces import TokenIds, tokenizer_path
from fuzzframe.session import shared_dir

DOCS = "doc_id long, text string, ids string, size int"  # the last two clash with names used inside the operators


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeilnorst", k=draw.randint(2, 9))) for _ in range(words))


def table(spark, texts):
    return spark.createDataFrame([(n, t, "x", 1) for n, t in enumerate(texts)], DOCS)


def whole_ids(name, text):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")


ODD = [None, "", " ", "one", "a  b", "tail ", " head\n\n x\t y", "don't DON'T x²5", "é é İs ΣΑΣ", "<|endoftext|> a", "b c<|endoftext|>d  <|startoftext|>", "<|ENDOFTEXT|> e",
       "a\x1cb \x1d c", "a  b", prose(1, 9000), prose(2, 30), prose(2, 30)]


@pytest.mark.parametrize("name", [packing.TOKENIZER, token_files.TOKENIZER])
def test_cached_pieces_give_the_ids_of_the_whole_text(name):
    found = TokenIds(tokenizer_path(name)).encode(ODD)
    assert [np.append(np.frombuffer(x, "<u4"), 1).tolist() for x in found] == [whole_ids(name, t).tolist() for t in ODD]


def test_packed_pieces_hold_every_id_once(spark):
    pieces = packing.pack_documents(table(spark, ODD).repartition(3), tokenizer_path(packing.TOKENIZER)).toPandas()
    for doc, text in enumerate(ODD):
        own = pieces[pieces.doc_id == doc].sort_values("start")
        assert b"".join(own.ids) == whole_ids(packing.TOKENIZER, text).tobytes()
        assert list(own.start) == list(own.length.cumsum() - own.length)
    placed = pieces.sort_values(["sequence_id", "offset"])
    assert (placed.offset == placed.groupby("sequence_id").length.cumsum() - placed.length).all()
    assert placed.groupby("sequence_id").length.sum().max() <= 2048
    assert packing.pack_documents(table(spark, ODD).limit(0), tokenizer_path(packing.TOKENIZER)).count() == 0


@pytest.mark.parametrize("ids", [[], [0], [MAX_ID], [5] * 5000, list(range(3000)), [1, 2, 3] * 4000])
def test_coded_blocks_round_trip_and_show_damage(ids):
    block = encode_block(np.array(ids, np.uint32))
    assert decode_block(block).tolist() == ids
    with pytest.raises(ValueError):
        decode_block(block[:-6] + bytes([block[-6] ^ 1]) + block[-5:])


def test_token_files_round_trip_in_document_order(spark):
    path = f"{shared_dir(spark)}/{uuid.uuid4().hex}"
    token_files.write_token_files(table(spark, ODD).repartition(4), path, tokenizer_path(token_files.TOKENIZER), block_ids=500)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.doc_id)
    start = 0
    for row, text in zip(rows, ODD, strict=True):
        ids = whole_ids(token_files.TOKENIZER, text)
        assert (row.start, row.n_tokens, zlib.crc32(row.ids)) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_near_duplicates_match_brute_force(spark):
    base = prose(5, 120).split()
    texts = [" ".join(base), " ".join(base), *[" ".join(base[:k] + ["new"] + base[k + 1:]) for k in range(3, 110, 9)],
             prose(6, 80), "two words", "Two, words!", None, "", "...", " ".join(base[:60])]
    got = {r.doc_id: (r.class_id, r.links) for r in ngram_join.near_duplicates(table(spark, texts)).collect()}
    sets = []
    for text in texts:
        words = ["".join(filter(str.isalnum, w.lower())) for w in (text or "").split()]
        words = [w for w in words if w]
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    for n, own in enumerate(sets):
        near = [m for m, other in enumerate(sets) if m != n and own and other and len(own & other) >= 0.8 * len(own | other)]
        assert got[n][1] == len(near), n
        assert got[n][0] == min([n, *near])
    assert [r.doc_id for r in ngram_join.keep_first_of_class(table(spark, texts)).orderBy("doc_id").collect()] == sorted({c for c, _ in got.values()})
    assert ngram_join.near_duplicates(table(spark, texts).limit(0)).count() == 0


def test_another_text_under_the_same_id_stays(spark):
    rows = [(1, prose(50, 40)), (1, prose(51, 40)), (1, prose(51, 40)), (2, prose(50, 40)), (None, "x"), (None, "x")]
    kept = ngram_join.keep_first_of_class(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, prose(50, 40)), (1, prose(51, 40)), (0, "x"), (0, "x")])


def test_fingerprints_follow_the_text(spark):
    texts = [f"the {prose(7, 6)} of {prose(8, 5)} and " * 3, None, prose(9, 40), prose(9, 40), "x", ""]
    rows = sorted(spot_signatures.edited_fingerprints(table(spark, texts)).collect(), key=lambda r: r.doc_id)
    for n, row in enumerate(rows):
        text, after = texts[n] or "", texts[(n + 1) % len(texts)] or ""
        cut = len(text) // 4
        assert row.edited_sha256 == hashlib.sha256((text[:len(text) - cut] + after[:cut]).encode()).hexdigest()
        assert 0 <= row.near_edited <= 1 and row.n_chars == len(text)
    assert rows[2].fingerprint == rows[3].fingerprint and rows[2].near_next == 1 and rows[0].near_next == 0
    assert spot_signatures.edited_fingerprints(table(spark, texts).limit(0)).count() == 0


def test_quality_is_learned_for_documents_held_out(spark):
    texts = [prose(n, 60) if n % 3 else " | ".join(prose(n, 60).split()) for n in range(300)] + [None, ""]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(n, int(n % 3 > 0)) for n in range(300)], "doc_id long, quality int")
    weights = quality.fit_quality(docs, labels)
    rows = docs.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), quality.quality_score(weights, F.col("text")).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in rows)
    judged = [(r.score >= quality.THRESHOLD) == (r.doc_id % 3 > 0) for r in rows if r.held_out and r.doc_id < 300]
    assert len(judged) > 30 and np.mean(judged) > 0.95
    assert set(quality.fit_quality(docs, labels.limit(0))) == {0.0}
