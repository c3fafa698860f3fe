"""Address filters: host and path rules, and a Bloom filter cascade for listed addresses.

A Bloom filter answers "maybe" for some keys that are not listed. When every key that
will ever be asked is known, those false answers can be listed too: the second filter
holds the unlisted keys that the first one lets through, the third the listed keys that
the second lets through, and so on until nothing passes wrongly. Reading the levels in
turn then gives the exact answer for each known key, with no join per page.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.session import stored

BITS_PER_KEY = 10
HASHES = 7


def url_parts(url: Column) -> tuple[Column, Column]:
    """``(host, path)`` of an address; both empty if it is null or has no ``://``.

    Only A-Z of the host are lower-cased. The path keeps its leading slash.
    """
    at = F.instr(url, "://")
    rest = F.coalesce(F.when(at > 0, F.substr(url, at + 3)), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0),
                       string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _slots(key: Column, level: int, bits: int) -> list[Column]:
    """The positions of a key's bits at one level."""
    return [F.pmod(F.xxhash64(key, F.lit(level * HASHES + h)), F.lit(bits)) for h in range(HASHES)]


def _filter_row(keys: DataFrame, level: int, bits: int) -> DataFrame:
    """One row with the level's bits as ``words array<long>``, 64 bits each."""
    slot = F.explode(F.array(*_slots(F.col("key"), level, bits)))
    words = (keys.select(slot.alias("slot"))
             .groupBy(F.floor(F.col("slot") / 64).alias("id"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("word")))
    words = keys.sparkSession.range(bits // 64).join(words, "id", "left")
    ordered = F.array_sort(F.collect_list(F.struct("id", F.coalesce("word", F.lit(0)).alias("word"))))
    return words.agg(F.transform(ordered, lambda w: w["word"]).alias("words"))


class Cascade:
    """Exact membership of every key in ``universe`` by alternating Bloom filters.

    ``universe`` has ``key`` (not null, distinct) and ``listed`` (boolean). Each level
    shrinks by the filters' error rate, so a handful suffices. A level takes
    ``BITS_PER_KEY`` bits for each key that it holds.
    """

    def __init__(self, universe: DataFrame):
        self.levels: list[tuple[DataFrame, int]] = []
        held = universe.where("listed").select("key")
        others = universe.where(~F.col("listed")).select("key")
        n = held.count()
        while n:
            bits = max(64, -(-n * BITS_PER_KEY // 64) * 64)
            level = len(self.levels)
            self.levels.append((stored(_filter_row(held, level, bits), "bloom"), bits))
            passed = stored(others.where(self._hit(F.col("key"), level)), "passed")
            held, others, n = passed, held, passed.count()

    def _hit(self, key: Column, level: int) -> Column:
        row, bits = self.levels[level]
        words = row.scalar()
        hit = F.lit(True)
        for slot in _slots(key, level, bits):
            word = F.get(words, F.floor(slot / 64).cast("int"))
            hit &= F.getbit(word, (slot % 64).cast("int")) == 1
        return hit

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed."""
        answer = F.lit(False)
        for level in reversed(range(len(self.levels))):
            answer = self._hit(key, level) & ~answer
        return answer


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], listed: DataFrame,
               max_listed: int = 50_000_000, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Allow or block every page by its address.

    ``rules`` are ``(verdict, "host/path")``. A rule fits its host and all subdomains if
    the address's path starts with the rule's; the longest one wins. Addresses without
    a rule are blocked if their host and path, joined, are in ``listed`` (``key``), and
    else allowed. They are looked up in a :class:`Cascade` of about ``max_listed`` listed
    addresses at most (some 60 MB of filter). More of them are dealt by a hash into several
    cascades, each of which judges the pages whose addresses it was made for.

    Returns the id, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``. A
    null address, or one without ``://``, has an empty host and path and is allowed
    unless the empty key is listed. Repeated rows give repeated results.
    """
    host, path = url_parts(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    rows = rows.select("*", F.concat("host", "path").alias("key"))
    listed = listed.select("key").where(F.col("key").isNotNull()).distinct()
    seen = rows.select("key").distinct()
    universe = stored(seen.join(listed.withColumn("listed", F.lit(True)), "key", "left")
                      .select("key", F.coalesce("listed", F.lit(False)).alias("listed")), "keys")
    parts = -(-universe.where("listed").count() // max_listed) or 1
    part = F.pmod(F.xxhash64("key"), F.lit(parts))
    rows = reduce(DataFrame.unionByName, (
        rows.where(part == i).withColumn("listed", Cascade(universe.where(part == i)).contains(F.col("key")))
        for i in range(parts)))

    rule = verdict = None
    for said, text in sorted(rules, key=lambda r: -len(r[1])):
        name, _, start = text.partition("/")
        fits = ((F.col("host") == name) | F.endswith(F.col("host"), F.lit("." + name))) \
            & F.startswith(F.col("path"), F.lit("/" + start))
        rule = F.when(fits, text) if rule is None else rule.when(fits, text)
        verdict = F.when(fits, said) if verdict is None else verdict.when(fits, said)
    by_list = F.when(F.col("listed"), "block").otherwise("allow")
    return rows.select(
        F.col("id").alias(id_col), "host", "path",
        (F.lit(None).cast("string") if rule is None else rule).alias("rule"),
        (by_list if verdict is None else verdict.otherwise(by_list)).alias("verdict"))
