"""Removal of lines that repeat an earlier line, exactly or but for one word.

Equal lines meet by their hash. For near copies, each line stands for itself and for all
its variants with one word left out (its deletion neighbourhood). Two lines that share a
variant made by leaving out the word at the same place differ in that word only; a line
that equals a variant of another one lacks one word of it. A single change leaves the
first or the second half of a line as it was, so only lines that share a half with another
line are spelt out. Groups are reduced to their earliest line and never paired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.llm.sizes import small
from cardsentry.session import stored

SHARED_WORDS = 3


def _lines(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, key, no, line)`` for every line; ``key`` tells documents of one id apart."""
    rows = documents.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("key"),
                            F.posexplode(F.split(text_col, "\n")).alias("no", "line"))
    line = F.btrim("line", F.lit(" \t\r"))
    return rows.withColumn("line", F.when(F.contains(line, F.lit("  ")), F.regexp_replace(line, " +", " "))
                           .otherwise(line))


def _halves(line: Column, words: Column) -> Column:
    """Hashes of a line's first and last words, just under half of them each.

    Lines of n and n + 1 words agree in one of the two halvings, whichever n is. Lines have at
    least three words; a halving that leaves no word would join all of those with three.
    """
    sizes = F.array_distinct(F.array(F.greatest(F.floor(words / 2), F.lit(2)), F.floor((words + 1) / 2)))
    return F.flatten(F.transform(sizes, lambda h: F.array(*(
        F.xxhash64(F.lit(side), h, F.call_function("substring_index", line, F.lit(" "), (side * (h - 1)).cast("int")))
        for side in (1, -1)))))


def _suspects(distinct: DataFrame) -> DataFrame:
    """Lines that share a half with another line.

    Halves are counted before they are shuffled, so one that many lines share is no burden.
    """
    met = distinct.select("first", F.explode("halves").alias("half"))
    shared = stored(met.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("half"), "shared")
    return met.join(small(shared, shared.count()), "half", "left_semi").select("first").distinct()


def _without(words: Column, at: Column) -> Column:
    """The words but for the one at place ``at``, counted from 1; 0 leaves all."""
    return F.when(at == 0, words).otherwise(F.concat(
        F.slice(words, 1, F.greatest(at - 1, F.lit(0))), F.slice(words, at + 1, F.size(words))))


def _near_repeats(lines: DataFrame) -> DataFrame:
    """Of distinct lines ``(first, line)`` those with an earlier one at most a word away.

    A variant too short to hold the words that near copies must share is left out.
    """
    words = lines.select("first", F.size(F.split("line", " ")).alias("n"),
                         F.posexplode(F.split("line", " ")).alias("at", "word"))
    order = Window.partitionBy("first").orderBy("at")
    line = Window.partitionBy("first")
    here, moved = F.xxhash64("word", "at"), F.xxhash64("word", F.col("at") - 1)
    # A variant's hash joins the words before the gap with those after it, one place down.
    hashed = (words.select("first", "n", (F.col("at") + 1).alias("at"), here.alias("here"), moved.alias("moved"))
              .withColumn("before", F.bit_xor("here").over(order).bitwiseXOR(F.col("here")))
              .withColumn("after", F.bit_xor("moved").over(line).bitwiseXOR(F.bit_xor("moved").over(order))))
    variants = hashed.where(F.col("n") > SHARED_WORDS).select("first", "at", F.col("before").bitwiseXOR(F.col("after")).alias("variant"))
    whole = hashed.groupBy("first").agg(F.lit(0).alias("at"), F.bit_xor("here").alias("variant"))
    rows = variants.unionByName(whole)

    me = F.struct("first", "at")
    same_gap, same = Window.partitionBy("variant", "at"), Window.partitionBy("variant")
    partner = F.when(F.col("at") == 0, F.min(F.when(F.col("at") > 0, me)).over(same)).otherwise(
        F.least(F.min(me).over(same_gap), F.min(F.when(F.col("at") == 0, me)).over(same)))
    found = (rows.withColumn("partner", partner).where(F.col("partner.first") < F.col("first"))
             .groupBy("first").agg(F.min(F.struct("partner", "at")).alias("p"))
             .select("first", "p.at", F.col("p.partner.first").alias("other"),
                     F.col("p.partner.at").alias("other_at")))
    text = lines.select("first", F.split("line", " ").alias("words"))
    other = text.select(F.col("first").alias("other"), F.col("words").alias("other_words"))
    return (found.join(text, "first").join(other, "other")
            .where(_without(F.col("words"), F.col("at"))
                   == _without(F.col("other_words"), F.col("other_at"))).select("first"))


def drop_repeated_lines(documents: DataFrame, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """The documents without lines that an earlier line already says.

    Lines are compared without surrounding blanks; several blanks in a row count as one. A
    line goes if an earlier one (by id, then place) is equal, or differs by one word
    replaced, added or left out and shares at least three others. Only blank lines stay
    whatever came before.

    Keeps all columns and adds ``n_lines`` and ``n_dropped`` (0 for null texts, which
    stay null). Repeated rows count as one document, so they keep their lines.
    """
    line = F.col("line")
    said = _lines(documents, id_col, text_col).where(line != "")
    near = F.substring_index(line, " ", SHARED_WORDS - 1) != line
    spaces = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    told = stored(said.select(
        F.struct("id", "key", "no").alias("place"), F.xxhash64("line").alias("hash"), F.hash("line").alias("more"),
        F.when(near, _halves(line, spaces + 1)).alias("halves")), "lines")
    distinct = stored(told.groupBy("hash", "more").agg(
        F.min("place").alias("first"), F.min("halves").alias("halves")), "distinct")

    suspects = stored(_suspects(distinct), "suspects")
    spelt = (_lines(documents, id_col, text_col).withColumn("first", F.struct("id", "key", "no"))
             .join(small(suspects, suspects.count()), "first").select("first", "line").distinct())
    near_repeats = _near_repeats(stored(spelt, "spelt")).withColumn("near", F.lit(True))
    fate = distinct.drop("halves").join(near_repeats, "first", "left")
    dropped = (told.join(fate, ["hash", "more"])
               .where(F.col("near") | (F.col("place") != F.col("first")))
               .groupBy(F.col("place.id").alias("_id"), F.col("place.key").alias("_key"))
               .agg(F.collect_set("place.no").alias("_gone")))
    dropped = stored(dropped, "dropped")

    lines = F.split(text_col, "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone"))
    text = F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")
    joined = documents.join(small(dropped, dropped.count(), 10_000),
                            F.col(id_col).eqNullSafe(F.col("_id"))
                            & (F.xxhash64(text_col) == F.col("_key")), "left")
    return joined.select(
        *(F.when(F.col("_gone").isNull(), F.col(c)).otherwise(text).alias(c) if c == text_col else F.col(c)
          for c in documents.columns if c not in ("n_lines", "n_dropped")),
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("_gone"), F.lit(0)).alias("n_dropped"))
