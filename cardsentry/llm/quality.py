"""A text quality score from a sparse ensemble of rules.

Small trees, grown over simple text statistics, suggest conjunctive rules: every path from
a root is one. A lasso logistic regression then weighs the rules and discards most of
them. What is left becomes one column expression, so scoring needs no Python.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.sizes import small
from cardsentry.session import stored

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZÀÁÂÄÇÈÉÊËÍÎÏÑÓÔÖÚÛÜ"
SYMBOLS = "#$%&*|!<>{}[]=~^\\@_"
STATS = ("log_chars", "word_chars", "distinct_words", "capitals", "symbols", "full_stops", "line_words")


def text_stats(text: Column) -> Column:
    """A struct of :data:`STATS` over the whole text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))

    def without(marks: str) -> Column:
        return F.length(F.translate(text, marks, ""))

    words = F.split(text, " ")
    n = F.size(words)
    stats = (F.log1p(F.length(text)), chars / n, F.size(F.array_distinct(words)) / n,
             1 - without(CAPITALS) / chars, 1 - without(SYMBOLS) / chars,
             (F.length(text) - F.length(F.replace(text, F.lit("."), F.lit("")))) / n,
             n / (1 + F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))))
    return F.struct(*(c.cast("double").alias(name) for c, name in zip(stats, STATS)))


def tree_rules(forest: str) -> list[tuple[tuple[int, str, float], ...]]:
    """Every path of the printed trees, as conjunctions of (statistic, relation, bound)."""
    rules, path = {}, []
    for line in forest.splitlines():
        test = re.match(r"( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if test:
            depth = len(test[1])
            path = [p for p in path if p[0] < depth] + [(depth, (int(test[2]), test[3], float(test[4])))]
            rules[tuple(sorted({p[1] for p in path}))] = None
    return list(rules)


@dataclass
class RuleModel:
    """Weighted rules; ``score`` turns a :func:`text_stats` column into a probability."""

    bias: float
    rules: list[tuple[tuple[tuple[int, str, float], ...], float]]

    def score(self, stats: Column) -> Column:
        total = F.lit(self.bias)
        for rule, weight in self.rules:
            total = total + F.when(holds(stats, rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(stats: Column, rule: tuple[tuple[int, str, float], ...]) -> Column:
    """Whether all comparisons of a rule hold."""
    out = F.lit(True)
    for feature, relation, bound in rule:
        value = stats[STATS[feature]]
        out = out & (value <= bound if relation == "<=" else value > bound)
    return out


def learn_rules(examples: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.001) -> RuleModel:
    """Learn from ``stats`` and ``label`` (0 or 1), using every row.

    With one kind of label only, the score is constant: their smoothed mean, or a half
    where there are no labels at all.
    """
    examples = stored(examples.where(F.col("label").isin(0, 1)).select("stats", F.col("label").cast("double")), "examples")
    n, good = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, n):
        return RuleModel(log((good + 1) / (n - good + 1)), [])
    values = F.array(*(F.col("stats")[s] for s in STATS))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1, maxMemoryInMB=64).fit(
        examples.select("label", array_to_vector(values).alias("features")))
    rules = tree_rules(forest.toDebugString)
    if not rules:
        return RuleModel(log((good + 1) / (n - good + 1)), [])
    told = F.array(*(holds(F.col("stats"), r).cast("double") for r in rules))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(
        examples.select("label", array_to_vector(told).alias("features")))
    return RuleModel(float(lasso.intercept),
                     [(r, float(w)) for r, w in zip(rules, lasso.coefficients.toArray()) if w])


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, told by their id, whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def learn_quality(documents: DataFrame, labels: DataFrame) -> tuple[RuleModel, DataFrame]:
    """The rule model, and ``(doc_id, key, stats)`` of every document, stored.

    ``key`` tells texts of one id apart. ``labels`` has ``doc_id`` and ``quality`` (0, 1 or null).
    """
    stats = stored(documents.select("doc_id", F.xxhash64("text").alias("key"),
                                    text_stats(F.col("text")).alias("stats")), "stats")
    marked = labels.select("doc_id", F.col("quality").alias("label"))
    return learn_rules(stats.join(marked, "doc_id").where(~held_out(F.col("doc_id")))), stats


def score_quality(documents: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    ``score`` is the probability of good quality by the whole text alone; null and empty
    texts have one too. ``predicted`` is 1 from a score of ``least``. Repeated rows give
    repeated results.
    """
    model, stats = learn_quality(documents, labels)
    scored = stats.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                          model.score(F.col("stats")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))


def keep_good(documents: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The documents that score at least ``least``, with their columns unchanged."""
    model, stats = learn_quality(documents, labels)
    # The statistics are stored, so that the rules read them rather than the text again.
    poor = (stats.where(model.score(F.col("stats")) < least)
            .select(F.col("doc_id").alias("_id"), F.col("key").alias("_key")).distinct())
    poor = stored(poor, "poor")
    return documents.join(small(poor, poor.count()), F.col("doc_id").eqNullSafe(F.col("_id"))
                          & (F.xxhash64("text") == F.col("_key")), "left_anti")
