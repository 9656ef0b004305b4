"""Near-duplicate groups, spelling variants and filter audits against brute force, on small texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from fuzzframe.llm import filter_audit, minhash_dedup, spelling_variants

DOCS = "doc_id long, text string, lang string, node string, n int, band int"  # the last three clash with names used inside


def table(spark, texts, langs=("en", None, "")):
    return spark.createDataFrame([(n, t, langs[n % len(langs)], "x", 1, 2) for n, t in enumerate(texts)], DOCS)


def prose(draw, words):
    return ["".join(draw.choices("abcdeilnorst", k=draw.randint(2, 9))) for _ in range(words)]


def edited(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.random()}"
    return words


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_duplicate_groups_match_brute_force(spark):
    draw = random.Random(1)
    base, other = prose(draw, 300), prose(draw, 90)
    texts = [" ".join(edited(draw, base, draw.randint(0, 9))) for _ in range(60)]
    texts += [" ".join(edited(draw, other, n % 4)) for n in range(20)] + [" ".join(prose(draw, 50)) for _ in range(20)]
    texts += [None, "", " \n", "Two words", "two\twords", "two words!", "É a", "é a", "a b", "\u0085", " ".join(prose(draw, 9000)), texts[0], texts[0].upper()]
    sets = [shingles(t) for t in texts]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    rows = minhash_dedup.duplicate_groups(table(spark, texts).repartition(3)).collect()
    got = {r.doc_id: tuple(r)[1:] for r in rows}
    assert len(rows) == len(texts)
    assert got == {n: (len(sets[n]), component[n], component[n] == n) for n in range(len(texts))}


def test_duplicate_groups_of_odd_rows(spark):
    text = "one two three four five six"
    rows = [(None, text), (None, text), (5, text), (5, text), (5, "something else"), (7, text), (8, "something else")]
    got = minhash_dedup.duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in got if r.doc_id) == [
        (5, 5, True), (5, 5, True), (5, 5, True), (7, 5, False), (8, 5, False)]
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)] * 2
    assert minhash_dedup.duplicate_groups(table(spark, [None])).collect()[0].n_shingles == 0
    assert minhash_dedup.duplicate_groups(table(spark, [text]).limit(0)).count() == 0


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_match_brute_force(spark):
    draw = random.Random(2)
    stems = ["".join(draw.choices("abéñ", k=draw.randint(4, 9))) for _ in range(120)] + ["aaaaaa", "aaaaa", "aaaaaaa", "thing", "think", "thinks", "étude"]
    texts = [" ".join(draw.choices(stems, weights=[1 + n % 7 * n for n in range(len(stems))], k=150)) for _ in range(200)] + [None, "", "A", "THING-ÉTUDE×aaaaa", "Thing " * 5000]
    counts = Counter()
    for doc, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{doc}:{word}".encode())
            counts[word[:h % len(word)] + word[h % len(word) + 1:] if h % 97 == 0 else word] += 1
    words = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    form = {}
    for word, n in words.items():
        best = min(((-m, w) for w, m in words.items() if near(word, w)), default=(0, None))
        form[word] = best[1] if -best[0] >= 2 * n else None
    expected = {}
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        expected[word] = (form[word], root, n, sum(near(word, w) for w in words), words.get(form[word]))
    got = {r.word: tuple(r)[1:] for r in spelling_variants.spelling_forms(spelling_variants.count_words(table(spark, texts).repartition(3))).collect()}
    assert len(words) > 100 and sum(e[0] is not None for e in expected.values()) > 20
    assert got == expected
    assert spelling_variants.spelling_forms(spelling_variants.count_words(table(spark, texts).limit(0))).count() == 0


def test_near_words_share_a_key_with_a_pivot():
    draw = random.Random(3)
    letters = "abc"
    rank = {a + b: (3 * letters.index(a) + letters.index(b), 9 + letters.index(b)) for a in letters for b in letters}
    for _ in range(4000):
        a = "".join(draw.choices(letters, k=draw.randint(5, 12)))
        at = draw.randrange(len(a) + 1)
        b = a[:at] + draw.choice(["", *letters]) + a[at + draw.randint(0, 1):]
        if len(b) >= 5 and near(a, b):
            (places, pivots, last), (places_b, pivots_b, last_b) = (spelling_variants.gram_prefix(w, rank) for w in (a, b))
            if last > last_b:
                a, b, pivots, places_b = b, a, pivots_b, places
            assert {k for i in pivots for k in spelling_variants.gram_keys(a, i)} & {k for i in places_b for k in spelling_variants.gram_keys(b, i)}, (a, b)


@pytest.fixture(scope="module")
def audit_texts():
    draw = random.Random(4)
    texts = []
    for n in range(80):
        words = prose(draw, draw.choice([5, 99, 100, 130]))
        if draw.random() < 0.4:
            words = draw.choices(words[:60], k=len(words))
        text = " ".join(words)
        text = text.upper() if draw.random() < 0.2 else text
        texts.append(text + draw.choice(["", "", " é$", " |"]))
        if draw.random() < 0.3:
            texts.append(draw.choice(texts))
    return texts + [None, "", "A" * 10, "é" * 9 + "A", "é" * 8 + "A", "a\x1cb", "word " * 100]


def test_filter_audit_matches_brute_force(spark, audit_texts):
    labels = [(n, n % 3 == 0, None if n % 5 else 1) for n in range(0, len(audit_texts), 2)] + [(0, 0, 0), (1, None, None)]
    good = {n for n, q, _ in labels if q == 1}
    toxic = {n for n, _, t in labels if t == 1}
    fails, parts = [], defaultdict(list)
    for n, text in enumerate(t or "" for t in audit_texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                  "D": bool(re.search(r"[#$%&*|]", text)), "E": text in [t or "" for t in audit_texts[:n]]}
        fails.append({name for name, failed in checks.items() if failed})
        parts[["en", "", ""][n % 3]].append(n)
    expected = {}
    for part, docs in parts.items():
        alone, shapley = Counter(), Counter()
        for order in permutations("ABCDE"):
            left = set(docs)
            for step, name in enumerate(order, 1):
                failing = {n for n in docs if name in fails[n]}
                gone = failing & left
                expected[part, "".join(order), step] = [len(left) - len(gone), len(gone), len(failing - left), 0, len(gone & good), len(gone & toxic), 0]
                left -= gone
                shapley[name] += len(gone)
                alone[name] = sum(fails[n] == {name} for n in docs)
        for (own, order, step), row in expected.items():
            if own == part:
                row[3], row[6] = alone[order[step - 1]], shapley[order[step - 1]]
    marks = spark.createDataFrame([(n, None if q is None else int(q), t) for n, q, t in labels], "doc_id long, quality int, toxic int")
    rows = filter_audit.filter_interactions(filter_audit.document_masks(table(spark, audit_texts).repartition(3)), marks).collect()
    assert len(rows) == 2 * 600
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in rows} == expected


def test_filter_audit_of_odd_rows(spark):
    rows = [(None, "x", "en"), (None, "x", "en"), (3, "x", "en"), (3, "x", "en"), (4, "x", "en"), (5, None, "en"), (6, "", "en")]
    masks = filter_audit.document_masks(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    repeated = masks.where(F.col("mask").bitwiseAND(filter_audit.REPEATED) > 0).select("doc_id").collect()
    assert sorted(r.doc_id for r in repeated) == [4, 6]
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_interactions(masks, none).where("good_lost + toxic_lost > 0").count() == 0
    assert filter_audit.filter_interactions(masks.limit(0), none).count() == 0
