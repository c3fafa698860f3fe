"""Resharding that moves as few bytes as it can.

Rows of one old shard and about one size form a block. The old shards' counts, the new
shards' capacities and the bytes that each move costs make a minimum-cost flow problem
over the blocks, small enough to solve in one place: its size depends on the number of
shards, never on the rows. Spark then gives every row its place within its block, which
decides the row's new shard and slot, and writes the shards that change.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.llm.sizes import small
from cardsentry.session import scratch_path, stored

PART_BYTES = 64 << 20


def min_cost_flow(edges: list[tuple], source, sink) -> dict[tuple, int]:
    """Cheapest maximum flow by shortest augmenting paths; edges are (from, to, room, cost)."""
    graph, room, cost = defaultdict(set), defaultdict(int), {}
    for a, b, most, price in edges:
        graph[a].add(b)
        graph[b].add(a)
        room[a, b] += most
        cost[a, b], cost[b, a] = price, -price
    level = defaultdict(int)
    while True:
        far, came, queue = {source: 0}, {}, [(0, str(source), source)]
        while queue:
            d, _, a = heapq.heappop(queue)
            if d > far[a]:
                continue
            for b in graph[a]:
                step = d + cost[a, b] + level[a] - level[b]
                if room[a, b] and step < far.get(b, float("inf")):
                    far[b], came[b] = step, a
                    heapq.heappush(queue, (step, str(b), b))
        if sink not in far:
            return {(a, b): room[b, a] for a, b, _, _ in edges if room[b, a]}
        for node in graph:
            level[node] += far.get(node, far[sink])
        path, b = [], sink
        while b != source:
            path.append((came[b], b))
            b = came[b]
        flow = min(room[e] for e in path)
        for a, b in path:
            room[a, b] -= flow
            room[b, a] += flow


def plan_moves(blocks: dict[tuple[int, int], tuple[int, int]], shards: int) -> dict[tuple, int]:
    """``{(block, shard): rows}`` that evens out the shards for the fewest bytes moved.

    ``blocks`` maps ``(old shard, size class)`` to ``(rows, mean bytes)``. Old shard i may
    keep its rows as new shard i. Every new shard gets the same number of rows or one more.
    """
    each, more = divmod(sum(n for n, _ in blocks.values()), shards)
    edges = [("extra", "end", more, 0)]
    for s in range(shards):
        edges += [("moved", ("shard", s), 1 << 60, 0), (("shard", s), "end", each, 0),
                  (("shard", s), "extra", 1, 0)]
    for block, (n, size) in blocks.items():
        edges += [("start", block, n, 0), (block, "moved", n, size)]
        if block[0] < shards:
            edges.append((block, ("shard", block[0]), n, 0))
    flow = min_cost_flow(edges, "start", "end")
    plan = {(b, b[0]): flow[b, ("shard", b[0])] for b in blocks if (b, ("shard", b[0])) in flow}
    movers = [[b, flow[b, "moved"]] for b in blocks if (b, "moved") in flow]
    for s in range(shards):
        wanted = flow.get(("moved", ("shard", s)), 0)
        while wanted:
            block, left = movers[-1]
            taken = min(wanted, left)
            plan[block, s] = plan.get((block, s), 0) + taken
            wanted, movers[-1][1] = wanted - taken, left - taken
            if left == taken:
                movers.pop()
    return plan


def reshard(documents: DataFrame, old_col: str, shards: int, folder: str | None = None,
            id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spread the documents evenly over ``shards``, moving the fewest bytes.

    Sizes are told apart by classes half a power of two wide. Rows of one old shard and class
    count alike, so what moves exceeds the least possible by that width at most.

    ``old_col`` names the present shard of each row; null is a shard of its own. The
    fullest old shards keep a place among the new ones. Row counts of the new shards
    differ by one at most.

    Shards that gain or lose rows are written under ``folder``, by default a new one under
    the shared checkpoint root: a ``shard=<n>`` folder each, of Parquet files in slot order,
    with the documents' columns, ``slot`` and ``old_shard``. Documents' own columns of these
    three names are replaced. Shards whose rows all stay are not written.

    Returns the id, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32`` (a null
    text counts as empty), ``law`` (``rows``), ``shard``, ``slot`` (from 0 without gaps in
    each shard), ``grown_shard`` (null: this law says nothing about later growth) and
    ``old_shard`` (the number of the old shard, by rows; as new shard if below ``shards``),
    for written shards as read back from their files.
    """
    spark = documents.sparkSession
    size = F.octet_length(F.coalesce(F.col(text_col), F.lit(""))).cast("long") + 16
    kind = F.floor(2 * F.log2(size)).cast("int")
    old = F.col(old_col).cast("string")

    by_block = (documents.select(old.alias("old"), kind.alias("class"), size.alias("size")).groupBy("old", "class")
                .agg(F.count(F.lit(1)).alias("n"), F.avg("size").alias("mean")).collect())
    filled: dict = defaultdict(int)
    for b in by_block:
        filled[b["old"]] += b["n"]
    number = {old: i for i, old in enumerate(sorted(filled, key=lambda o: (-filled[o], o is not None, o or "")))}
    plan = plan_moves({(number[b["old"]], b["class"]): (b["n"], round(b["mean"])) for b in by_block}, shards)
    names = {i: old for old, i in number.items()}
    changed = {s for (block, shard) in plan if block[0] != shard for s in (block[0], shard)}
    whole = [names[i] for i in names if i < shards and i not in changed]

    # Each block's rows, in order, go to its shards in turn, the one that they are in last;
    # each shard's slots fill in turn.
    begin, slot, ranges = defaultdict(int), defaultdict(int), []
    for ((i, k), shard), n in sorted(plan.items(), key=lambda move: (move[0][0], move[0][1] == move[0][0][0], move[0][1])):
        at = begin[i, k]
        ranges.append((names[i], i, k, at, at + n, shard, slot[shard]))
        begin[i, k] += n
        slot[shard] += n
    moves = spark.createDataFrame(ranges, "old string, old_shard int, class int, begin long, end long, "
                                          "shard int, slot long")
    moves = moves.groupBy("old", "class").agg(
        F.first("old_shard").alias("old_shard"), F.collect_list(F.struct("begin", "end", "shard", "slot")).alias("moves"))

    # A large block is ranked in parts, so that no task orders more than a part of it.
    parts = max(1, -(-round(sum(b["n"] * b["mean"] for b in by_block)) // PART_BYTES))
    # Rows are told apart by all columns that can be hashed, so that a repeated task ranks them alike.
    row = F.xxhash64(*(c for c, t in documents.dtypes if "map<" not in t and "variant" not in t))
    rows = documents.select(F.struct(*documents.columns).alias("doc"), old.alias("old"), kind.alias("class"),
                            size.alias("size"), row.alias("row"))
    rows = rows.withColumn("part", F.pmod("row", F.lit(parts)))
    part = ["old", "class", "part"]
    before = Window.partitionBy("old", "class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(part).agg(F.count(F.lit(1)).alias("n"))
               .select(*part, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    offsets = stored(offsets, "offsets")
    offsets = small(offsets, offsets.count())
    rank = F.col("rank") + F.col("offset")
    move = F.filter("moves", lambda m: (m["begin"] <= rank) & (rank < m["end"]))[0]

    def place(some: DataFrame) -> DataFrame:
        # The window needs no further shuffle, and what it ranks is written where it is.
        some = some.repartition("old", "part")
        ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy(part).orderBy("size", "row")) - 1)
        placed = (ranked.alias("r").join(F.broadcast(moves).alias("m"), F.expr("r.old <=> m.old and r.class = m.class"))
                  .join(offsets.alias("o"),
                        F.expr("r.old <=> o.old and r.class = o.class and r.part = o.part"))
                  .select("doc", "old_shard", rank.alias("place"), move.alias("move")))
        return placed.select(
            *(F.col("doc")[c].alias(c) for c in documents.columns if c not in ("shard", "slot", "old_shard")),
            "old_shard", (F.col("move.slot") + F.col("place") - F.col("move.begin")).alias("slot"), "move.shard")

    stays = F.when(F.col("old").isNull(), F.lit(None in whole)).otherwise(
        F.col("old").isin([o for o in whole if o is not None]))
    out = place(rows.where(stays))
    if changed:
        folder = folder or scratch_path(spark, "shards")
        moved = place(rows.where(~stays))
        moved.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
        back = spark.read.schema(moved.schema).parquet(folder)
        out = out.unionByName(back) if whole else back
    text = F.coalesce(F.col(text_col), F.lit(""))
    return out.select(
        id_col, size.alias("size"), F.crc32(F.encode(text, "utf-8")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "old_shard")
