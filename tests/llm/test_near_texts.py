"""Near duplicates against comparing all pairs of shingle sets."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from cardsentry.llm import near_texts
from cardsentry.llm.shingles import shingles


def word_sets(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def plain(rows):
    sets = [word_sets(t) for _, t in rows]
    near = [[j for j in range(len(rows)) if j != i and sets[i]
             and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in range(len(rows))]
    first = [d for d, _ in rows]
    for _ in rows:
        first = [min([first[i], *(first[j] for j in near[i])]) for i in range(len(rows))]
    return {d: (first[i], len(near[i]), first[i] == d) for i, (d, _) in enumerate(rows)}


def test_shingles_tell_equal_word_runs():
    texts = ["a b c d e f", None, "", " a\tb\nc d  e", "a b", "b a", "x a b c d e", "a b c", "é b c d e f"]
    hashed, begin = shingles(pa.array(texts))
    got = [set(hashed[a:b].tolist()) for a, b in zip(begin, begin[1:])]
    want = [word_sets(t) for t in texts]
    assert [len(g) for g in got] == [len(w) for w in want]
    assert all(len(got[i] & got[j]) == len(want[i] & want[j]) for i in range(9) for j in range(9))


def test_bands_reach_the_recall():
    bands, rows = near_texts.choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.999 and bands * rows <= 128


def test_matches_comparing_all_pairs(documents, monkeypatch):
    monkeypatch.setattr(near_texts, "TILE_TEXTS", 7)  # so that groups span several tiles
    rnd = random.Random(3)
    prose = lambda n: [f"w{rnd.randrange(300)}" for _ in range(n)]
    texts = [None, None, "", " \n", "one", "One", "two words"]
    for n, copies in ((200, 40), (60, 5), (9, 3), (3000, 3)):
        base = prose(n)
        for _ in range(copies):
            words = list(base)
            for _ in range(rnd.randrange(1 + n // 40)):
                words[rnd.randrange(n)] = "new"
            texts.append(" ".join(words))
    texts += [" ".join(prose(80)) for _ in range(60)] + texts[10:30]
    rows = [(1000 - i, t) for i, t in enumerate(texts)]
    got = near_texts.near_duplicates(documents(rows)).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == plain(rows) and len(got) == len(rows)


def test_odd_rows(documents):
    docs = documents([(1, "a b c"), (1, "a b c"), (None, "a b c"), (1, "x y z"), (2, None)])
    docs = docs.withColumn("key", F.lit("x")).withColumn("copies", F.lit(0))
    got = sorted((str(r["doc_id"]), r["n_links"], r["kept"]) for r in near_texts.near_duplicates(docs).collect())
    assert got == [("1", 0, True), ("1", 2, True), ("1", 2, True), ("2", 0, True), ("None", 2, True)]
    assert near_texts.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_class_stays(spark, documents):
    docs = documents([(1, "a b c"), (1, "A b c"), (2, "a b c"), (2, "x y z"), (None, "a b c"), (None, "p q"),
                      (None, "p q"), (3, None), (3, None), (4, "only one")])
    got = corpus_pipeline.near_copies(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted((str(r["doc_id"]), (r["text"] or "").lower()) for r in got.collect()) == [
        ("1", "a b c"), ("2", "x y z"), ("3", ""), ("3", ""), ("4", "only one"), ("None", "p q")]
