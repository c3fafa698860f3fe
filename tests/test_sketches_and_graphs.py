"""Approximate reports stay within their error bounds; graph jobs match brute force."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from cardsentry import jobs
from cardsentry.operators import graph
from cardsentry.operators.graph import normalise_phone
from cardsentry.plans.state import deduplicated_transactions
from cardsentry.sources.inputs import read_inputs
from tests.conftest import data_dir


def test_distinct_cards_estimate_within_five_percent(spark):
    folder = data_dir("sf0.01")
    exact = {r.terminal: r.n for r in deduplicated_transactions(read_inputs(spark, folder))
             .where(F.col("terminal").isNotNull()).groupBy("terminal")
             .agg(F.countDistinct("card_num").alias("n")).collect()}
    est = {r.terminal: r.cards_estimate for r in jobs.approx_cards_per_terminal(spark, folder).collect()}
    assert set(est) == set(exact)
    for t, n in exact.items():
        assert abs(est[t] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    tx = deduplicated_transactions(read_inputs(spark, folder)).where(
        (F.col("oper_result") == "SUCCESS") & F.col("amt").isNotNull())
    values = defaultdict(list)
    for r in tx.select("oper_type", F.col("amt").cast("double").alias("a")).collect():
        values[r.oper_type].append(r.a)
    for r in jobs.approx_amount_quantiles(spark, folder).collect():
        xs = sorted(values[r.oper_type])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            share = sum(1 for x in xs if x <= v) / len(xs)
            exact = next(x for i, x in enumerate(xs, start=1) if i / len(xs) >= q)
            assert v in xs
            assert abs(share - q) <= 0.01 + 1e-9 or abs(v - exact) <= 0.05 * abs(exact)


def test_heavy_cards_are_all_found(spark):
    folder = data_dir("sf0.01")
    tx = deduplicated_transactions(read_inputs(spark, folder)).where(F.col("card_num").isNotNull())
    n = tx.count()
    counts = {r.card_num: r["count"] for r in tx.groupBy("card_num").count().collect()}
    got = {r.card_num: r.est_share for r in jobs.approx_heavy_cards(spark, folder).collect()}
    for card, c in counts.items():
        if c / n >= 0.01:
            assert abs(got[card] - c / n) <= 0.001
        if c / n < 0.005:
            assert card not in got


def test_sample_is_reproducible_and_unique(spark):
    folder = data_dir("sf0.01")
    a = jobs.sample_for_review(spark, folder).select("trans_id").collect()
    b = jobs.sample_for_review(spark, folder).select("trans_id").collect()
    assert sorted(a) == sorted(b) and len({r.trans_id for r in a}) == len(a)
    tx = deduplicated_transactions(read_inputs(spark, folder))
    ok = tx.where(F.col("oper_result") == "SUCCESS").count()
    other = tx.count() - ok
    picked = jobs.sample_for_review(spark, folder)
    got_ok = picked.where(F.col("oper_result") == "SUCCESS").count()
    got_other = picked.count() - got_ok
    assert abs(got_ok - 0.01 * ok) <= 4 * math.sqrt(0.01 * ok) + 2
    assert abs(got_other - 0.1 * other) <= 4 * math.sqrt(0.1 * other) + 2


def test_identity_rings_match_union_find(spark):
    folder = data_dir("sf0.001")
    rows = read_inputs(spark, folder).clients.select(
        "client_id", normalise_phone(F.col("phone")).alias("ph"), "passport_num").collect()
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    first_of: dict[str, str] = {}
    for r in rows:
        if r.client_id is None:
            continue
        find(r.client_id)
        for key in ([f"p:{r.ph}"] if r.ph else []) + ([f"d:{r.passport_num}"] if r.passport_num else []):
            if key in first_of:
                a, b = find(first_of[key]), find(r.client_id)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first_of[key] = r.client_id
    groups = defaultdict(list)
    for c in parent:
        groups[find(c)].append(c)
    want = {c: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for c in g}
    got = {r.client_id: (r.ring_id, r.ring_size)
           for r in jobs.shared_identity_rings(spark, folder).collect()}
    assert got == want


def test_long_chains_are_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(130)] + [(500, 501), (501, 500), (7000, 7000)],
                                  "src long, dst long")
    got = {r["vertex"]: r["component"] for r in graph.connected_components(edges).collect()}
    assert got == {i: 0 for i in range(131)} | {500: 500, 501: 500}


def test_communities_hold_cards_and_terminals(spark):
    tx = spark.createDataFrame([("a", "x")] * 3 + [("b", "x")] * 2 + [("c", "z")] * 3 + [("d", "z")],
                               "card_num string, terminal string")
    groups: dict = {}
    for r in graph.card_terminal_communities(tx).collect():
        groups.setdefault(r["community"], set()).add(r["node"])
    assert sorted(map(sorted, groups.values())) == [["a", "b", "x"], ["c", "d", "z"]]
