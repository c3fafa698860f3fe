"""Positions of regular-expression matches, from built-in functions alone."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches; ``pattern`` must not match an empty string."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def match_steps(text: Column, words: Column, kind: int, pattern: str) -> Column:
    """``array<struct<kind, step, gap, word>>`` of the :func:`matches` in ``words``.

    ``gap`` is the length of the text between the match and the one before it, which is
    what splitting by the same pattern leaves. Texts without a match give null unsplit.
    """
    pairs = F.arrays_zip(words.alias("word"),
                         F.slice(F.split(text, pattern), 1, F.size(words)).alias("gap"))
    steps = F.transform(pairs, lambda p, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("step"), F.length(p["gap"]).alias("gap"),
        p["word"].alias("word")))
    return F.when(F.size(words) > 0, steps)


def match_end(row: str) -> Column:
    """End of each exploded step in code points, exclusive; ``row`` names its text."""
    order = Window.partitionBy(row, "kind").orderBy("step")
    return F.sum(F.col("gap") + F.length("word")).over(order)
