"""Held-out accuracy of the rule model, and odd inputs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cardsentry.llm.quality import keep_good, score_quality, tree_rules


def test_held_out_documents_are_judged_well(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_quality(docs, labels)
    assert scored.count() == docs.count()
    held = scored.where("held_out").join(labels, "doc_id").where("quality is not null").collect()
    good = [r["score"] for r in held if r["quality"] == 1]
    bad = [r["score"] for r in held if r["quality"] == 0]
    wins = sum((g > b) + (g == b) / 2 for g in good for b in bad) / len(good) / len(bad)
    assert wins > 0.9
    assert sum(r["predicted"] == r["quality"] for r in held) > 0.9 * len(held)


def test_paths_become_rules():
    printed = """Model
  Tree 0 (weight 1.0):
    If (feature 3 <= 0.5)
     If (feature 0 > 2.0)
      Predict: 1.0
     Else (feature 0 <= 2.0)
      Predict: 0.0
    Else (feature 3 > 0.5)
     Predict: 0.0
"""
    a, b = (3, "<=", 0.5), (3, ">", 0.5)
    assert tree_rules(printed) == [(a,), ((0, ">", 2.0), a), ((0, "<=", 2.0), a), (b,)]


def test_odd_rows_and_missing_labels(documents):
    docs = documents([(1, None), (1, None), (2, ""), (None, "word " * 50000)]).withColumn("stats", F.lit(1))
    labels = docs.select("doc_id", F.lit(None).cast("int").alias("quality"))
    assert [r["score"] for r in score_quality(docs, labels).collect()] == [0.5] * 4
    good = labels.withColumn("quality", F.lit(1))
    assert keep_good(docs, good).columns == docs.columns and keep_good(docs, good).count() == 4
    assert score_quality(docs.limit(0), labels).count() == 0
