"""Near words and their forms against comparing every two words."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsentry.llm import spelling
from cardsentry.llm.spelling import group_spellings, near_pairs, spelling_variants


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(counts, shortest, least=2, times=10):
    """Rows of every word, by comparing it with all others."""
    words = {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}
    forms, out = {}, {}
    for w, n in words.items():
        around = sorted((-words[v], v) for v in words if near(w, v))
        fits = around and -around[0][0] >= times * n
        forms[w] = around[0][1] if fits else None
        out[w] = (forms[w], n, len(around), -around[0][0] if fits else None)
    for w, (form, *rest) in out.items():
        root = w
        while forms[root]:
            root = forms[root]
        out[w] = (form, root, *rest)
    return out


def rows(df):
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in df.collect()}


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("abé", min_size=1, max_size=6), unique=True, max_size=40))
def test_pairs_are_all_pairs_one_edit_apart(words):
    got = [(int(a), int(b)) for i, j in near_pairs(words) for a, b in zip(i, j)]
    assert sorted(got) == [(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if near(a, b)]


@pytest.mark.parametrize("tile", [20_000, 15], ids=["one tile", "many tiles"])
def test_forms_equal_comparing_all(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE_WORDS", tile)
    rnd = random.Random(2)
    counts = Counter()
    for _ in range(25):
        word = "same" * (rnd.random() < 0.5) + "".join(rnd.choices("abcdé", k=rnd.randrange(3, 8)))
        for n in (400, 40, 3, 3, 2, 1):
            counts[word] += n
            at = rnd.randrange(len(word))
            word = word[:at] + rnd.choice(["", "x", word[at] + "y"]) + word[at + 1:]
    counts["long" * 5000] = counts["long" * 5000 + "s"] = 2
    data = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,)] * 3
    want = plain(counts, 4)
    assert rows(group_spellings(spark.createDataFrame(data, "word string"), 4)) == want
    assert any(r[0] not in (None, r[1]) for r in want.values())


def test_words_of_texts(documents):
    # Misspelt words, made up for this test.
    texts = ["Variant variant-VARIANT " * 10, "varient\nvarient", None, "", "123 short", "Éclairs éclairs éclairs Éclairs"]
    docs = documents(texts).selectExpr("*", "'other' as word", "1 as n")
    assert rows(spelling_variants(docs)) == {
        "variant": (None, "variant", 30, 1, None), "varient": ("variant", "variant", 2, 1, 30),
        "éclairs": (None, "éclairs", 2, 1, None), "Éclairs": (None, "Éclairs", 2, 1, None)}
    assert spelling_variants(docs.limit(0)).collect() == []
