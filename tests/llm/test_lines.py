"""Line removal against comparing every line with every earlier one."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from cardsentry.llm.lines import drop_repeated_lines


def near(a, b):
    """Whether two word lists are at most one word apart."""
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def shared(a, b):
    """How many words two lists share that are one word apart."""
    return len(a) - 1 if len(a) == len(b) else min(len(a), len(b))


def plain(texts):
    seen, out = [], []
    for text in texts:
        kept = []
        for line in (text or "").split("\n"):
            words = [w for w in line.strip(" \t\r").split(" ") if w]
            repeat = words and any(words == o or (shared(words, o) >= 3 and near(words, o)) for o in seen)
            seen.append(words)
            if not repeat:
                kept.append(line)
        out.append(None if text is None else "\n".join(kept))
    return out


def test_matches_comparing_all_lines(documents):
    rnd = random.Random(2)
    base = [[f"w{rnd.randrange(60)}" for _ in range(n)] for n in (1, 2, 3, 4, 5, 6, 9, 10, 11, 12, 20, 21, 40)]
    lines = []
    for _ in range(400):
        words = list(rnd.choice(base))
        for _ in range(rnd.choice([0, 1, 1, 2])):
            at = rnd.randrange(len(words) or 1)
            words[at:at + rnd.choice([0, 1])] = [f"n{rnd.randrange(9)}"] * rnd.choice([0, 1])
        lines.append(rnd.choice(["", " "]) + " ".join(words) + rnd.choice(["", "\r"]))
    texts = [None, "", "\n\n", "a b\na b", "x y z\nx y z", "q " * 30000]
    texts += ["\n".join(lines[i:i + 5]) for i in range(0, 400, 5)]
    got = {r["doc_id"]: r for r in drop_repeated_lines(documents(texts)).collect()}
    assert [got[i]["text"] for i in range(len(texts))] == plain(texts)
    assert sum(r["n_dropped"] for r in got.values()) > 100


def test_short_lines_and_added_words(documents):
    nine = "one two three four five six seven eight nine"
    texts = ["Yes.\nhttps://example.org/a\n\nred  blue", "Yes.\nhttps://example.org/a\n\nred blue\nred green",
             nine, nine + " ten", "a b c d", "a b x d", "a b c"]
    got = {r["doc_id"]: r["text"] for r in drop_repeated_lines(documents(texts)).collect()}
    assert got == {0: texts[0], 1: "\nred green", 2: nine, 3: "", 4: "a b c d", 5: "", 6: ""}


def test_copies_of_short_lines_leave_no_document(spark, documents):
    docs = documents(["Yes.\nNo way\nthe end is near", "No way\n\nYes.", "", "Yes.\nnew"])
    assert {r["doc_id"]: r["text"] for r in corpus_pipeline.lines(spark, docs, "").collect()} == {
        0: "Yes.\nNo way\nthe end is near", 2: "", 3: "new"}


def test_shared_ids_extra_columns_and_empty_table(documents):
    docs = documents([(1, "a b c\nd e f"), (1, "a b c\nd e f"), (None, "d e f"), (1, "g h i\nd e f")])
    docs = docs.withColumn("key", F.lit(1)).withColumn("line", F.lit("x")).withColumn("n_lines", F.lit(1))
    got = sorted((str(r["doc_id"]), r["text"]) for r in drop_repeated_lines(docs).collect())
    assert got[:3].count(("1", "a b c")) == 2 and ("None", "d e f") in got and ("1", "g h i") in got
    assert drop_repeated_lines(docs.limit(0)).count() == 0
