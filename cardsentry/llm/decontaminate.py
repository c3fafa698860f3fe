"""Benchmark passages inside documents, by a prefix-filtered containment join.

A document contains a window of benchmark words only if it contains the window's rarest
words. So only those are looked up: the few rarest of the benchmark itself, and of these
the one that the documents use least. Each hit fixes where the item would have to begin in the document; that alignment must
then hold for whole windows, word by word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.sizes import small
from cardsentry.session import stored

NO_WORD_RANGES = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
NO_WORD = "".join(c for c in map(chr, range(128)) if not (c.isdigit() or c.islower()))
WINDOW_WORDS = 13
PREFIX_WORDS = 3


def benchmark_words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, with only A-Z lower-cased."""
    plain = F.length(text) == F.octet_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    # Splitting is far quicker than extracting each word, but leaves an empty string where
    # the text begins or ends between words.
    trimmed = F.btrim(F.coalesce(lowered, F.lit("")), F.lit(NO_WORD))
    return F.when(trimmed != "", F.split(trimmed, f"[{NO_WORD_RANGES}]+")).otherwise(
        F.array().cast("array<string>"))


def _prefixes(items: DataFrame) -> DataFrame:
    """``(item, begin, at, word)``: each window's rarest words by the benchmark's own count.

    ``word`` is hashed. Of equally rare words the longest come first.
    """
    begins = F.explode(F.sequence(F.lit(0), F.size("words") - F.col("n")))
    places = (items.select("item", "n", "words", begins.alias("begin"))
              .select("item", "begin", F.posexplode(F.slice("words", F.col("begin") + 1, F.col("n")))
                      .alias("at", "word"))
              .select("item", "begin", (F.col("begin") + F.col("at")).alias("at"), "word"))
    used = (items.select(F.explode("words").alias("word")).groupBy("word")
            .agg(F.count(F.lit(1)).alias("used")))
    order = F.array_sort(F.collect_list(F.struct("used", -F.length("word"), "at", F.xxhash64("word").alias("word"))))
    return (places.join(used, "word").groupBy("item", "begin")
            .agg(F.explode(F.slice(order, 1, PREFIX_WORDS)).alias("p"))
            .select("item", "begin", "p.at", "p.word"))


def find_contamination(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: how much of it repeats benchmark items word for word.

    A window is 13 consecutive words of an item; a shorter item is one window. A document
    word inside any occurrence of a window counts as hit. A document is contaminated if
    hits are at least a twentieth of its words.

    Returns the id, the columns named in ``keep``, ``n_words``, ``n_hit``, ``n_items``
    (items with an occurring window), ``items_sha256`` (of their ids, sorted as text and
    comma-joined) and ``contaminated``. Null and empty texts have no words. Items without
    an id or words are ignored. Documents that share an id are matched separately.
    """
    texts = documents.select(F.xxhash64(id_col).alias("key"),
                             F.col(text_col).alias("text"))
    item_words = benchmark.select(F.col(item_col).cast("string").alias("id"),
                                  benchmark_words(F.col(item_text_col)).alias("words"))
    items = stored(item_words.where(F.col("id").isNotNull() & (F.size("words") > 0)).distinct()
                   .select(F.xxhash64("id", "words").alias("item"), "id", "words",
                           F.least(F.lit(WINDOW_WORDS), F.size("words")).alias("n")), "items")

    prefixes = stored(_prefixes(items), "prefixes")
    vocabulary = prefixes.select("word").distinct()
    words = (texts.select("key", F.posexplode(benchmark_words(F.col("text"))).alias("place", "word"))
             .select("key", "place", F.xxhash64("word").alias("word")))
    places = stored(words.join(small(vocabulary, vocabulary.count()), "word"), "places")
    # Of each window's prefix only the word that the documents use least is needed.
    # A window with a prefix word that no document has cannot occur.
    used = places.groupBy("word").agg(F.count(F.lit(1)).alias("used"))
    anchors = (prefixes.join(used, "word", "left").groupBy("item", "begin")
               .agg(F.min(F.struct(F.coalesce("used", F.lit(0)).alias("used"), "at", "word")).alias("rarest"))
               .where("rarest.used > 0").select("item", "rarest.at", "rarest.word").distinct())
    # A document carries an item's words once, however often the item may begin in it.
    aligned = (places.join(anchors, "word").groupBy("key", "item")
               .agg(F.collect_set(F.col("place") - F.col("at")).alias("begins")))
    candidates = (aligned.join(items, "item").groupBy("key")
                  .agg(F.collect_list(F.struct("begins", "id", "n", "words")).alias("tries")))
    candidates = stored(candidates, "alignments")

    rows = (documents.select(F.xxhash64(id_col).alias("_key"), F.col(id_col).alias("_id"),
                             F.struct(*keep, F.lit(0)).alias("_kept"),
                             benchmark_words(F.col(text_col)).alias("_words"))
            .join(small(candidates, candidates.count(), 10_000), F.col("_key") == F.col("key"), "left"))

    def occurring(t: Column) -> Column:
        """Places in the document where a whole window of the aligned item stands."""
        windows = F.sequence(F.lit(0), F.size(t["words"]) - t["n"])
        return F.flatten(F.transform(t["begins"], lambda b: F.filter(
            F.transform(windows, lambda s: b + s), lambda p: (p >= 0) & (
                F.slice("_words", F.greatest(p, F.lit(0)) + 1, t["n"]) == F.slice(t["words"], p - b + 1, t["n"])))))

    found = F.filter(F.transform("tries", lambda t: F.struct(
        t["id"].alias("id"), t["n"].alias("n"), occurring(t).alias("places"))),
        lambda f: F.size(f["places"]) > 0)
    rows = rows.select("_id", "_kept", F.size("_words").cast("long").alias("n_words"), found.alias("found"))
    hit = F.flatten(F.transform("found", lambda f: F.flatten(F.transform(
        f["places"], lambda p: F.sequence(p, p + f["n"] - 1)))))
    names = F.array_sort(F.array_distinct(F.transform("found", lambda f: f["id"])))
    none = F.array().cast("array<string>")
    rows = rows.select("_id", "_kept", "n_words",
                       F.coalesce(F.size(F.array_distinct(hit)), F.lit(0)).cast("long").alias("n_hit"),
                       F.coalesce(names, none).alias("names"))
    return rows.select(F.col("_id").alias(id_col), *(F.col("_kept")[c].alias(c) for c in keep),
                       "n_words", "n_hit", F.size("names").cast("long").alias("n_items"),
                       F.sha2(F.array_join("names", ","), 256).alias("items_sha256"),
                       ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))
