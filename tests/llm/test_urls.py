"""Address rules and the filter cascade against plain membership."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardsentry.llm import urls
from cardsentry.llm.urls import Cascade, judge_urls


def test_cascade_is_exact_for_all_known_keys(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"),
                                      (F.col("id") % 7 == 0).alias("listed"))
    cascade = Cascade(keys)
    assert len(cascade.levels) > 1
    assert keys.where(cascade.contains(F.col("key")) != F.col("listed")).count() == 0


def test_rules_and_parts(spark):
    addresses = ["https://A.Example.ORG/es/x?y", "http://example.org/en/12", "x://example.org/en/2#a/b",
            "https://b.com/fr/1", "https://b.com", "https://com/de/", "nothing", None, "",
            "http://notorg/x", "http://a.net/p?q=http://c.org/", "http://É.org/"]
    pages = spark.createDataFrame([(i, u, "", 1) for i, u in enumerate(addresses)],
                                  "page_id long, url string, key string, listed int")
    listed = spark.createDataFrame([("a.net/p",), ("a.net/p",), (None,), ("unseen/",)], "key string")
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/")]
    got = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages, rules, listed).collect()}
    assert got[0] == ("a.example.org", "/es/x", "example.org/es/", "block")
    assert got[1] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert got[2] == ("example.org", "/en/2", "org/", "allow")
    assert got[3][2:] == ("com/fr/", "allow") and got[4] == ("b.com", "", None, "allow")
    assert got[5][2:] == ("com/de/", "block")
    assert got[6] == got[7] == got[8] == ("", "", None, "allow")
    assert got[9][2:] == (None, "allow") and got[10] == ("a.net", "/p", None, "block")
    assert got[11][0] == "É.org"
    assert judge_urls(pages.limit(0), [], listed.limit(0)).count() == 0


def test_many_listed_addresses_are_dealt_into_cascades(spark, monkeypatch):
    made = []

    class Counted(Cascade):
        def __init__(self, universe):
            super().__init__(universe)
            made.append(universe.count())

    monkeypatch.setattr(urls, "Cascade", Counted)
    pages = spark.range(900).selectExpr("id % 600 as page_id", "concat('http://a.net/', id % 600, repeat('x', 5000)) as url")
    listed = spark.range(0, 2000, 4).selectExpr("concat('a.net/', id, repeat('x', 5000)) as key")
    got = judge_urls(pages, [], listed, max_listed=40).collect()
    assert len(made) == 4 and sum(made) == 600 and len(got) == 900
    assert all((r["verdict"] == "block") == (r["page_id"] % 4 == 0) for r in got)
