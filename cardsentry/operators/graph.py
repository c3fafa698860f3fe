"""Graph jobs over clients, cards and terminals, as iterated DataFrame joins.

Connected components alternate large-star and small-star steps, which shorten long
chains quickly, until every vertex points straight at its component's smallest vertex.
Groups that share an attribute are linked as stars (each member to the group's smallest
member) rather than as all pairs, so a phone shared by many clients adds edges linear in
their number. Each round is written to the shared checkpoint folder, which keeps plans
short and lets a lost executor recompute only the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.session import stored


def normalise_phone(c) -> F.Column:
    """Digits only; an 11-digit number starting with 8 gets 7 instead; empty is NULL."""
    digits = F.regexp_replace(c, r"[^0-9]", "")
    fixed = F.when((F.length(digits) == 11) & digits.startswith("8"),
                   F.concat(F.lit("7"), F.substring(digits, 2, 10))).otherwise(digits)
    return F.when(fixed == "", F.lit(None).cast("string")).otherwise(fixed)


def star_edges(memberships: DataFrame, vertex: str, group: str) -> DataFrame:
    """Undirected edges linking each group's members to its smallest member."""
    hub = memberships.groupBy(group).agg(F.min(vertex).alias("hub"))
    edges = (memberships.join(hub, group)
             .where(F.col(vertex) != F.col("hub"))
             .select(F.col(vertex).alias("src"), F.col("hub").alias("dst")))
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One star step over ``(hi, lo)`` edges, ``hi > lo``.

    The large step links each vertex's greater neighbours to the smallest vertex near
    it; the small step links the vertex and its smaller neighbours to it.
    """
    ends = edges.select(F.col("hi").alias("at"), F.col("lo").alias("near"))
    if large:
        ends = ends.unionByName(edges.select(F.col("lo").alias("at"), F.col("hi").alias("near")))
    least = ends.groupBy("at").agg(F.min("near").alias("least"))
    least = least.select("at", F.least("at", "least").alias("least"))
    if large:
        moved = (edges.select(F.col("lo").alias("at"), "hi").join(least, "at")
                 .select("hi", F.col("least").alias("lo")))
    else:
        moved = (ends.join(least, "at").where(F.col("near") != F.col("least"))
                 .select(F.col("near").alias("hi"), F.col("least").alias("lo"))
                 .unionByName(least.select(F.col("at").alias("hi"), F.col("least").alias("lo"))))
    return moved.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(vertex, component)`` with the smallest vertex of each component as its id.

    ``edges`` has ``src`` and ``dst`` in either direction. Vertices without edges to
    others are absent. Runs until a round changes nothing; one small count per round.
    """
    now = stored(edges.where(F.col("src") != F.col("dst"))
                 .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
                 .distinct(), "edges")
    mark = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo")))
    before, after = None, now.select(mark).first()[0]
    while before != after:
        now = stored(_star(_star(now, large=True), large=False), "edges")
        before, after = after, now.select(mark).first()[0]
    return (now.select(F.col("hi").alias("vertex"), F.col("lo").alias("component"))
            .unionByName(now.select(F.col("lo").alias("vertex"), F.col("lo").alias("component"))
                         .distinct()))


def shared_identity_rings(client_versions: DataFrame) -> DataFrame:
    """Clients linked through a shared phone or passport in any row version.

    Returns ``client_id, ring_id, ring_size`` for rings of two or more clients.
    """
    rows = client_versions.where(F.col("client_id").isNotNull())
    phones = rows.select("client_id", normalise_phone(F.col("phone")).alias("g")) \
        .where(F.col("g").isNotNull()).select("client_id", F.concat(F.lit("p:"), "g").alias("g"))
    passports = rows.where(F.col("passport_num").isNotNull()).select(
        "client_id", F.concat(F.lit("d:"), "passport_num").alias("g"))
    members = phones.unionByName(passports).distinct()
    comps = connected_components(star_edges(members, "client_id", "g"))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("ring_size"))
    return (comps.join(sizes, "component")
            .where(F.col("ring_size") >= 2)
            .select(F.col("vertex").alias("client_id"), F.col("component").alias("ring_id"),
                    "ring_size"))


def _heaviest_label(pairs: DataFrame, labels: DataFrame, side: str, other: str,
                    current: DataFrame | None) -> DataFrame:
    """The label with the largest total weight among each ``side`` vertex's neighbours.

    A tie keeps the vertex's current label, else takes the smallest.
    """
    votes = (pairs.join(labels.withColumnRenamed("vertex", other), other)
             .groupBy(F.col(side).alias("vertex"), "label").agg(F.sum("w").alias("score")))
    old = F.lit(None).cast("string")
    if current is not None:
        votes = votes.join(current.withColumnRenamed("label", "old"), "vertex", "left")
        old = F.col("old")
    best = F.min(F.struct(-F.col("score"), ~F.col("label").eqNullSafe(old), F.col("label")))
    return votes.groupBy("vertex").agg(best["label"].alias("label"))


def card_terminal_communities(tx: DataFrame, min_weight: int = 1) -> DataFrame:
    """Communities of cards and terminals by weighted label propagation.

    The bipartite graph links a card and a terminal with the number of their
    transactions. Terminals and cards take turns to adopt the label carrying the largest
    total weight among their neighbours, until neither side changes. A turn never lowers
    the weight inside communities, so this ends. Returns
    ``node, kind, community, community_size, community_cards, community_terminals``.
    """
    rows = tx.where(F.col("card_num").isNotNull() & F.col("terminal").isNotNull())
    pairs = stored(rows.groupBy(F.concat(F.lit("c:"), "card_num").alias("card"),
                                F.concat(F.lit("t:"), "terminal").alias("term"))
                   .agg(F.count(F.lit(1)).alias("w")).where(F.col("w") >= min_weight), "pairs")
    cards = pairs.select(F.col("card").alias("vertex"), F.col("card").alias("label")).distinct()
    terms, before, after = None, None, 0
    mark = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("vertex", "label")))
    while before != after:
        terms = stored(_heaviest_label(pairs, cards, "term", "card", terms), "labels")
        cards = stored(_heaviest_label(pairs, terms, "card", "term", cards), "labels")
        before, after = after, (terms.select(mark).first()[0], cards.select(mark).first()[0])
    labels = cards.unionByName(terms)
    sizes = labels.groupBy("label").agg(
        F.count(F.lit(1)).alias("community_size"),
        F.count(F.when(F.col("vertex").startswith("c:"), F.lit(1))).alias("community_cards"),
        F.count(F.when(F.col("vertex").startswith("t:"), F.lit(1))).alias("community_terminals"))
    return (labels.join(sizes, "label")
            .select(F.substring("vertex", 3, 1 << 20).alias("node"),
                    F.when(F.col("vertex").startswith("c:"), F.lit("card"))
                    .otherwise(F.lit("terminal")).alias("kind"),
                    F.col("label").alias("community"), "community_size", "community_cards",
                    "community_terminals"))
