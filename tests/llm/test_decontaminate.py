"""Contamination against a word-by-word search."""

from __future__ import annotations

import hashlib
import random
import re
import string

from cardsentry.llm.decontaminate import find_contamination

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plain(text, items):
    w, hit, names = words(text), set(), set()
    for name, item in items:
        i = words(item)
        n = min(13, len(i))
        for s in range(len(i) - n + 1) if n and name is not None else ():
            for p in range(len(w) - n + 1):
                if w[p:p + n] == i[s:s + n]:
                    hit |= set(range(p, p + n))
                    names.add(str(name))
    said = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
    return len(w), len(hit), len(names), said, bool(hit) and 20 * len(hit) >= len(w)


def test_matches_word_by_word_search(spark, documents):
    rnd = random.Random(4)
    prose = lambda n: " ".join(rnd.choice("alpha Beta gamma É é delta of the x1 ß".split()) for _ in range(n))
    items = [(i, prose(n)) for i, n in enumerate([30, 13, 14, 5, 2, 1, 40, 0])]
    items += [(10, items[0][1]), (2, items[2][1]), (None, prose(20)), (11, None), (12, "...!")]
    texts = [None, "", "of", prose(4000), items[0][1], prose(9) + " " + items[6][1][20:120] + prose(3),
             (items[1][1] + " ") * 40, items[0][1].upper(), items[2][1].replace(" ", "--\n") + prose(900)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(texts + [prose(60) for _ in range(20)])
    got = {r["doc_id"]: tuple(r)[1:] for r in find_contamination(docs, bench).collect()}
    want = {r["doc_id"]: plain(r["text"], items) for r in docs.collect()}
    assert got == want
    assert sum(v[4] for v in want.values()) > 3


def test_empty_tables_and_shared_ids(spark, documents):
    bench = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    docs = documents([(5, "one two three"), (5, "nothing here"), (5, "one two three")])
    assert sorted(r["n_hit"] for r in find_contamination(docs, bench, keep=("text", "lang")).collect()) == [0, 3, 3]
    assert find_contamination(docs, bench.limit(0)).where("contaminated").count() == 0
    assert find_contamination(docs.limit(0), bench).count() == 0


def test_a_long_text_full_of_one_short_item(spark, documents):
    bench = spark.createDataFrame([(1, "spam"), (2, "spam " * 12), (3, "other words")], "item_id long, text string")
    docs = documents(["spam " * 20000, "spam ham"])
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["n_items"]) for r in find_contamination(docs, bench).collect()}
    assert got == {0: (20000, 20000, 2), 1: (2, 1, 1)}
