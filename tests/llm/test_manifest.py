"""Trees and proofs against building them plainly."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from cardsentry.llm.manifest import build_manifest, fold, proof_digest, row_digest

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """Root of a list of ``(digest, members)``; appends siblings to each member's proof."""
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for run in runs:
            for i, (_, members) in enumerate(run):
                for proof in members:
                    proof += [d for j, (d, _) in enumerate(run) if j != i]
        nodes = [(sha(*(d for d, _ in run)), [m for _, members in run for m in members]) for run in runs]
    return nodes[0]


def plain_manifest(rows):
    """Sorted ``(id, leaf, subroot, root, digest of the proof)``."""
    out, tops = [], []
    for lang in sorted({r[2] for r in rows}, key=lambda g: (g is not None, (g or "").encode())):
        leaves = sorted(((r[0] is not None, r[0] or 0, plain_leaf(r), r[0]) for r in rows if r[2] == lang), key=lambda r: r[:3])
        proofs = [[] for _ in leaves]
        top = climb([(leaf, [proof]) for (_, _, leaf, _), proof in zip(leaves, proofs)])
        tops.append(top)
        out += [(key, leaf, top[0], proof) for (_, _, leaf, key), proof in zip(leaves, proofs)]
    root = climb(tops)[0]
    return sorted(((key, leaf, subroot, root, sha(*proof)) for key, leaf, subroot, proof in out), key=str)


def manifest_of(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    leaves = docs.select("doc_id", "lang", row_digest(*map(F.col, COLUMNS)).alias("leaf"),
                         row_digest(*map(F.col, COLUMNS[:-1]), F.upper("text")).alias("seen"), F.lit(1).alias("root"))
    return build_manifest(leaves, "doc_id", "lang", "leaf")


def rows_of(sizes):
    return [(k * 1000 - i, None if i % 5 else "web", lang, i, None if i % 7 == 3 else f"Text é {i % 50}")
            for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]


@pytest.mark.parametrize("sizes", [
    {"en": 600, None: 9, "de": 1, "fr": 8, "": 3, "é": 65}, {"en": 1}, {"en": 9}, {"en": 1, "de": 1},
    {f"l{i}": 1 + i % 3 for i in range(20)}], ids=["uneven", "one row", "one group", "lone rows", "many groups"])
def test_manifest_equals_plain_trees(spark, sizes):
    rows = rows_of(sizes)
    got = manifest_of(spark, rows).select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("p"),
        fold(F.col("leaf"), F.col("proof")).alias("up"), fold(F.col("seen"), F.col("proof")).alias("changed"), "seen").collect()
    assert sorted((tuple(r[:5]) for r in got), key=str) == plain_manifest(rows)
    for r in got:
        assert r["up"] == r["root"] and (r["changed"] == r["root"]) == (r["seen"] == r["leaf"])


def test_repeated_rows_and_null_ids(spark):
    rows = [(None, "a", "en", 1, "x"), (None, "a", "en", 1, "y"), (7, None, None, None, None)] * 6 + [(7, "b", "en", 1, "x" * 100_000)]
    got = manifest_of(spark, rows).select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")))
    assert sorted(map(tuple, got.collect()), key=str) == plain_manifest(rows)


def test_no_rows(spark):
    assert manifest_of(spark, []).collect() == []
