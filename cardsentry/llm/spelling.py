"""Grouping spelling variants of words by reduced-alphabet generation.

Every letter is hashed to one of a few symbols, which leaves short words over a small
alphabet. All words one edit away from such a reduced word are few enough to list. They are
looked up among the reduced words of the vocabulary, and what they find is compared letter
by letter. One edit leaves either the beginning or the end of a word alone, so words are
first brought together by these, and the long lists never leave their task.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.sizes import small
from cardsentry.session import stored

SYMBOLS = 4
TILE_WORDS = 20_000
LOOKUPS = 4_000_000  # keys looked up at once
BASE = 0x9E3779B97F4A7C15
FOUND = "word string, n_near long, form string, form_n long"


def word_runs(text: Column, shortest: int) -> Column:
    """All runs of at least ``shortest`` Latin letters (A-Z, a-z, U+00C0 to U+00FF); null has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"[A-Za-zÀ-ÿ]{{{shortest},}}"), F.lit(0))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z alone."""
    lowered = F.lower(text)
    return F.when(text == lowered, text).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _neighbours(symbols: np.ndarray, power: np.ndarray) -> np.ndarray:
    """Hashes of each row's reduced word and of all words one edit away from it.

    A word's hash is the sum of its symbols, from 1 up, times powers of an odd number.
    """
    m, length = symbols.shape
    terms = symbols * power[:length]
    before = np.zeros((m, length + 1), np.uint64)
    np.cumsum(terms, axis=1, out=before[:, 1:])
    whole = before[:, -1:]
    after = whole - before
    down = np.uint64(pow(BASE, -1, 1 << 64))
    out = [whole, before[:, :-1] + after[:, 1:] * down]
    for symbol in range(1, SYMBOLS + 1):
        s = np.uint64(symbol)
        out.append(whole + (s - symbols) * power[:length])
        out.append(before + s * power[:length + 1] + after * np.uint64(BASE))
    return np.hstack(out)


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the rows of two tables of letters are one edit apart; ``b`` may have a column more."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    same = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    rest = np.arange(a.shape[1]) >= same[:, None]
    return ~((a != b[:, 1:]) & rest).any(axis=1)


def near_pairs(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs ``(i, j)`` of distinct words one edit apart, in both orders, some at a time."""
    if not words:
        return
    lengths = np.array([len(w) for w in words])
    letters, symbols, row = {}, {}, np.zeros(len(words), np.int64)
    power = np.multiply.accumulate(np.append(np.uint64(1), np.full(lengths.max() + 1, BASE, np.uint64)))
    hashes = np.zeros(len(words), np.uint64)
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        row[at] = np.arange(len(at))
        letters[length] = np.array([words[i] for i in at], f"U{length}").view(np.uint32).reshape(len(at), length)
        mixed = letters[length].astype(np.uint64) * np.uint64(BASE)
        symbols[length] = (mixed >> np.uint64(40)) % np.uint64(SYMBOLS) + np.uint64(1)
        hashes[at] = (symbols[length] * power[:length]).sum(axis=1, dtype=np.uint64)
    order = np.argsort(hashes, kind="stable")
    reduced, first, count = np.unique(hashes[order], return_index=True, return_counts=True)
    marks = np.zeros(1 << 22, bool)  # most keys are told to be unknown by 22 of their bits
    marks[reduced >> np.uint64(42)] = True
    for length in letters:
        at = np.flatnonzero(lengths == length)
        step = max(1, LOOKUPS // ((2 * SYMBOLS + 2) * (int(length) + 1)))
        for begin in range(0, len(at), step):
            keys = _neighbours(symbols[length][begin:begin + step], power)
            i, k = np.nonzero(marks[keys >> np.uint64(42)])
            keys = keys[i, k]
            found = np.minimum(np.searchsorted(reduced, keys), len(reduced) - 1)
            known = reduced[found] == keys
            pairs = np.unique(i[known] * len(reduced) + found[known])  # an edit may be spelt in several ways
            i, found = np.divmod(pairs, len(reduced))
            n = count[found]
            j = order[np.repeat(first[found] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            i = np.repeat(at[begin + i], n)
            for other in (length - 1, length, length + 1):
                some = np.flatnonzero(lengths[j] == other)
                for part in np.array_split(some, len(some) * int(length) // LOOKUPS + 1):
                    if len(part):
                        a, b = letters[length][row[i[part]]], letters[other][row[j[part]]]
                        near = part[_one_edit(a, b) if other >= length else _one_edit(b, a)]
                        yield i[near], j[near]


def _compare(table: pa.Table, ends: int) -> pa.Table:
    """For each word of two tiles the number of words near it, and the most frequent of them."""
    table = table.sort_by("word")  # by UTF-8 bytes, which is the order of code points
    words, n = table.column("word").to_pylist(), table.column("n").to_numpy()
    tile = table.column("tile").to_numpy()
    across, by_end = table.column("low")[0] != table.column("high")[0], table.column("by_end")[0].as_py()
    begins = np.unique([w[:ends] for w in words], return_inverse=True)[1]
    closes = np.unique([w[len(w) - ends:] for w in words], return_inverse=True)[1]
    near, best = np.zeros(len(words), np.int64), np.full(len(words), -1)
    for i, j in near_pairs(words):
        # A pair alike at both ends meets twice and counts where the beginnings meet.
        fits = (closes[i] == closes[j]) & (begins[i] != begins[j]) if by_end else begins[i] == begins[j]
        if across:
            fits &= tile[i] != tile[j]
        i, j = i[fits], j[fits]
        near += np.bincount(i, minlength=len(words))
        order = np.lexsort((j, -n[j], i))
        i, j = i[order], j[order]
        lead = np.flatnonzero(np.append(True, i[1:] != i[:-1])[:len(i)])
        i, j = i[lead], j[lead]
        old = best[i]
        better = (old < 0) | (n[j] > n[old]) | ((n[j] == n[old]) & (j < old))
        best[i[better]] = j[better]
    some = np.flatnonzero(near)
    return pa.table({"word": pa.array([words[i] for i in some], pa.string()), "n_near": near[some],
                     "form": pa.array([words[i] for i in best[some]], pa.string()), "form_n": n[best[some]]})


def near_words(words: DataFrame, shortest: int) -> DataFrame:
    """``(word, n_near, form, form_n)``: how many words are one edit away, and the most frequent one.

    ``words`` have distinct ``word`` of at least ``shortest`` letters, and ``n``. Ties go to the
    first in code-point order. Words with none near are absent. Words that share an end with
    very many others are dealt into tiles, of which every two meet in one task.
    """
    ends = shortest // 2
    cells = -(-2 * words.count() // TILE_WORDS) or 1
    by_end = F.explode(F.array(F.lit(False), F.lit(True)))
    end = F.when(F.col("by_end"), F.right("word", F.lit(ends))).otherwise(F.left("word", F.lit(ends)))
    items = words.select("word", "n", by_end.alias("by_end")).withColumn("cell", F.pmod(F.xxhash64(end), F.lit(cells)))
    tiles = items.groupBy("by_end", "cell").agg(F.ceil(F.count(F.lit(1)) / (2 * TILE_WORDS)).cast("int").alias("tiles"))
    dealt = (items.join(small(tiles, 2 * cells), ["by_end", "cell"])
             .withColumn("tile", F.pmod(F.xxhash64("word"), "tiles").cast("int"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .withColumn("low", F.least("tile", "with")).withColumn("high", F.greatest("tile", "with"))
             .drop("with", "tiles"))
    found = dealt.groupBy("by_end", "cell", "low", "high").applyInArrow(lambda table: _compare(table, ends), FOUND)
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")))


def group_spellings(words: DataFrame, shortest: int = 7, least: int = 2, times: int = 10) -> DataFrame:
    """Find for each word the frequent word that it is probably a variant of.

    ``words`` has one row per occurrence, in column ``word``; other columns are not read. Words
    of fewer than ``shortest`` code points, or that occur fewer than ``least`` times, are left
    out, null too. Two words are near if one inserted, deleted or replaced code point tells them
    apart. A word's ``form`` is the near word that occurs most often (ties: the first in
    code-point order), if that is at least ``times`` as often as the word itself, else null.

    Returns ``word``, ``form``, ``root`` (the last word on the way from form to form; the word
    itself if it has none), ``n`` (occurrences), ``n_near`` and ``form_n``.
    """
    counted = (words.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") >= least))
    counted = stored(counted, "words")
    fits = F.col("form_n") >= times * F.col("n")
    told = stored(counted.join(near_words(counted, shortest), "word", "left").select(
        "word", F.when(fits, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(fits, F.col("form_n")).alias("form_n")), "forms")

    # Each form occurs `times` as often as the last, which bounds the way; each join doubles it.
    most = told.agg(F.max("n")).first()[0] or 1
    roots = told.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, times))))):
        roots = stored(roots, "roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return told.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(documents: DataFrame, text_col: str = "text", shortest: int = 7, least: int = 2,
                      times: int = 10) -> DataFrame:
    """:func:`group_spellings` of all words of the documents, with A-Z in lower case."""
    runs = documents.select(F.explode(word_runs(F.col(text_col), shortest)).alias("word"))
    return group_spellings(runs.select(lower_ascii(F.col("word")).alias("word")), shortest, least, times)
