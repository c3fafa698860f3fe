"""Even shards, and the flow against trying every plan."""

from __future__ import annotations

import itertools
import random
import zlib
from collections import Counter

from pyspark.sql import functions as F

from cardsentry.llm import shards
from cardsentry.llm.shards import plan_moves, reshard


def moved_bytes(blocks, plan):
    return sum(n * blocks[b][1] for (b, s), n in plan.items() if b[0] != s)


def test_plan_moves_fewest_bytes():
    rnd = random.Random(1)
    for _ in range(30):
        blocks = {(old, k): (rnd.randrange(1, 5), rnd.randrange(1, 50)) for old in range(2) for k in range(2)}
        plan = plan_moves(blocks, 2)
        total = sum(n for n, _ in blocks.values())
        loads = Counter()
        for (_, s), n in plan.items():
            loads[s] += n
        assert max(loads.values()) - min(loads[s] for s in range(2)) <= 1
        best = min(moved_bytes(blocks, {(b, 0): k for b, k in zip(blocks, c)}
                               | {(b, 1): blocks[b][0] - k for b, k in zip(blocks, c)})
                   for c in itertools.product(*(range(n + 1) for n, _ in blocks.values()))
                   if sum(c) in (total // 2, -(-total // 2)))
        assert moved_bytes(blocks, plan) == best


def test_rows_are_spread_evenly(spark, documents, tmp_path):
    texts = ["é" * (i % 90) if i % 11 else None for i in range(500)]
    docs = documents(texts).withColumn("source", F.when(F.col("doc_id") % 3 > 0, F.concat(F.lit("s"), F.col("doc_id") % 4)))
    got = reshard(docs.withColumn("size", F.lit("x")), "source", 7).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(500))
    counts = Counter(r["shard"] for r in got)
    assert sorted(counts) == list(range(7)) and max(counts.values()) - min(counts.values()) <= 1
    for s, n in counts.items():
        assert sorted(r["slot"] for r in got if r["shard"] == s) == list(range(n))
    for r in got:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 16, zlib.crc32(data))

    placement = reshard(docs, "source", 7, str(tmp_path / "out")).collect()
    changed = {s for r in placement if r["shard"] != r["old_shard"] for s in (r["shard"], r["old_shard"])}
    back = spark.read.parquet(str(tmp_path / "out"))
    assert {r[0] for r in back.select("shard").distinct().collect()} == changed & set(counts)
    assert back.count() == sum(counts[s] for s in changed & set(counts))


def test_moved_shards_hold_every_row_in_slot_order(spark, documents, tmp_path):
    moved = documents([(None if i % 5 == 0 else i // 2, f"text {i // 3}") for i in range(20)])
    stay = documents([(i, "b") for i in range(10)])
    docs = moved.withColumn("shard", F.lit("a")).unionByName(stay.withColumn("shard", F.lit(None).cast("string")))
    got = reshard(docs, "shard", 3, str(tmp_path / "out"))
    back = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(r["shard"] for r in back.select("shard").distinct().collect()) == [0, 2]
    assert Counter(r["text"] for r in back.collect()) == Counter(f"text {i // 3}" for i in range(20))
    assert back.where("doc_id is null").count() == 4
    assert back.where(F.col("_metadata.row_index") != F.col("slot")).count() == 0
    assert sorted((r["shard"], r["slot"]) for r in got.collect()) == [(s, i) for s in range(3) for i in range(10)]
    assert got.where("shard = 1 and old_shard = 1 and size = 17").count() == 10


def test_blocks_ranked_in_parts(documents, monkeypatch):
    monkeypatch.setattr(shards, "PART_BYTES", 500)
    got = reshard(documents(["same size"] * 300), "source", 4).collect()
    assert sorted((r["shard"], r["slot"]) for r in got) == [(s, i) for s in range(4) for i in range(75)]


def test_few_repeated_and_no_rows(documents):
    docs = documents([(1, "a"), (1, "a"), (None, None)])
    got = reshard(docs, "source", 40).collect()
    assert len({r["shard"] for r in got}) == 3 and {r["slot"] for r in got} == {0}
    assert reshard(docs.limit(0), "source", 40).count() == 0


def test_the_smallest_rows_move(spark, documents):
    # All are of one class of sizes. Two thirds must move, and the smallest are cheapest.
    docs = documents(["x" * (1100 + 7 * i) for i in range(30)]).withColumn("source", F.when(F.col("doc_id") < 100, "a"))
    moved = sorted(r["size"] for r in reshard(docs, "source", 3).collect() if r["shard"] != r["old_shard"])
    assert moved == [1116 + 7 * i for i in range(20)]
