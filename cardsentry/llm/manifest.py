"""A Merkle manifest of a dataset, with a proof for every row.

Every row is a leaf: a digest of its fields. Each group's leaves form a tree, and the
groups' roots form one more tree above them. Proofs grow by pointer jumping: each node
first holds its siblings' digests and points to its parent. Joining the nodes with
themselves appends what the node pointed to has, which doubles the distance each time, so
that a few joins take every leaf to the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.llm.sizes import small
from cardsentry.session import stored

TOP = -1  # number of the tree over the groups' roots
PLACE_BITS = 33  # of a monotonically increasing id, the bits that count rows within a partition


def _sha(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _joined(digests: Column) -> Column:
    return F.aggregate(digests, F.lit(b""), lambda all_, d: F.concat(all_, d))


def row_digest(*fields: Column) -> Column:
    """Hexadecimal SHA-256 of the fields: each ``-`` if null, else its UTF-8 length, ``:`` and it."""
    texts = [f.cast("string") for f in fields]
    return _sha(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                           for t in texts)))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: _sha(F.concat(_hex(step["left"]), digest, _hex(step["right"]))))


def proof_digest(proof: Column) -> Column:
    """One digest over all siblings of a proof, from the leaf up and from left to right."""
    return _sha(_hex(_joined(F.transform(proof, lambda step: F.concat(step["left"], step["right"])))))


def _numbered(rows: DataFrame, within: str, order: list) -> DataFrame:
    """Add ``at``, each row's place from 0 among the rows of its ``within``, and their number ``n``.

    Rows are sorted across partitions; only each partition's counts are added up.
    """
    rows = stored(rows.repartitionByRange(within, *order).sortWithinPartitions(within, *order)
                  .withColumn("_place", F.monotonically_increasing_id()), "in-order")
    part = F.shiftright("_place", PLACE_BITS)
    whole = Window.partitionBy(within)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = stored(rows.groupBy(within, part.alias("_part")).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
                  .select(within, "_part", F.sum("_n").over(whole).alias("n"),
                          (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift")), "runs")
    return (rows.withColumn("_part", part).join(small(runs, runs.count()), [within, "_part"])
            .withColumn("at", F.col("_place") + F.col("_shift")).drop("_part", "_place", "_shift"))


def _grow(nodes: DataFrame, fan: int) -> tuple[list[DataFrame], DataFrame]:
    """Build each tree above its ``nodes``; returns the links to parents and the trees' roots.

    ``nodes`` have ``tree``, ``at``, ``n``, ``node`` (key), ``digest`` and ``row`` (null above
    the leaves). Links have ``node``, ``up`` (the parent's key), ``proof`` and ``row``.
    """
    links, roots, level = [], [], 0
    most = nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        roots.append(nodes.where("n = 1"))
        level += 1
        run = F.floor(F.col("at") / fan)
        runs = stored(
            nodes.where("n > 1").groupBy("tree", run.alias("at"))
            .agg(F.first("n").alias("n"), F.collect_list(F.struct("at", "node", "digest", "row")).alias("run"))
            .withColumn("run", F.array_sort("run", lambda a, b: (a["at"] - b["at"]).cast("int")))
            .withColumn("up", F.struct("tree", F.lit(level).alias("level"), "at")), "runs")
        digests, i = F.col("run.digest"), F.col("i")
        links.append(runs.select("run", "up", F.posexplode("run").alias("i", "child")).select(
            F.col("child.node").alias("node"), "up", F.array(F.struct(
                _joined(F.slice(digests, 1, i)).alias("left"),
                _joined(F.slice(digests, i + 2, fan)).alias("right"))).alias("proof"), F.col("child.row").alias("row")))
        kind = nodes.schema["row"].dataType
        nodes = runs.select("tree", "at", F.ceil(F.col("n") / fan).alias("n"), F.col("up").alias("node"),
                            F.unhex(_sha(_hex(_joined(digests)))).alias("digest"), F.lit(None).cast(kind).alias("row"))
        most = -(-most // fan)
    roots.append(nodes)
    whole = roots[0]
    for more in roots[1:]:
        whole = whole.unionByName(more)
    return links, whole


def build_manifest(leaves: DataFrame, id_col: str, group_col: str, leaf_col: str, fan: int = 8) -> DataFrame:
    """Build the trees over ``leaf_col`` (see :func:`row_digest`) and prove every leaf.

    Each group's leaves ascend by ``id_col``. While a tree's level has several nodes, every
    ``fan`` consecutive ones are digested into one (the last run may be shorter). Groups'
    roots, ordered by ``group_col`` with null first, are joined up in the same way.

    Returns the given rows and columns with ``subroot``, ``root`` and ``proof``: per level the
    digests ``left`` and ``right`` of the node, in binary form. Columns of these names are
    replaced. Null ids come first; repeated rows are leaves of their own, with equal digests.
    """
    rest = F.struct(*(c for c in leaves.columns if c not in ("subroot", "root", "proof")))
    rows = leaves.select(F.col(group_col).alias("group"), F.col(id_col).alias("id"),
                         F.unhex(leaf_col).alias("digest"), rest.alias("row"))
    rows = stored(rows, "leaves")
    trees = _numbered(rows.select("group").distinct().withColumn("all", F.lit(0)), "all", [F.asc_nulls_first("group")])
    trees = stored(trees.select("group", F.col("at").alias("tree"), F.col("n").alias("trees")), "trees")
    count = trees.count()
    numbered = small(trees, count).alias("t")
    rows = rows.alias("r").join(numbered, F.expr("r.group <=> t.group")).select("tree", "id", "digest", "row")
    nodes = _numbered(rows, "tree", [F.asc_nulls_first("id"), F.asc("digest")])
    own = F.struct("tree", F.lit(0).alias("level"), "at")

    links, subroots = _grow(nodes.select("tree", "at", "n", own.alias("node"), "digest", "row"), fan)
    subroots = stored(subroots.select("tree", "node", "digest", "row"), "subroots")
    upper, root = _grow(subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("at"),
                                        F.lit(count).cast("long").alias("n"), "node", "digest", "row"), fan)
    root = root.select("node", "digest", "row").first()
    if root is None:
        return leaves.limit(0).select("*", *(F.lit("").alias(c) for c in ("subroot", "root"))).withColumn(
            "proof", F.array(F.struct(F.lit(b"").alias("left"), F.lit(b"").alias("right"))))

    inner = outer = None
    for link in links + upper:
        above, leaf = link.where("row is null").drop("row"), link.where("row is not null")
        inner, outer = (above, leaf) if inner is None else (inner.unionByName(above), outer.unionByName(leaf))
    depth = len(links) + len(upper)
    if not depth:  # a single row is the root itself
        outer = stored(subroots.select("node", F.col("node").alias("up"), F.array().cast(
            "array<struct<left:binary,right:binary>>").alias("proof"), "row"), "root")
    reach = 1
    while reach < depth:
        # Only nodes this far up can be pointed to, so the looked-up side shrinks fast.
        inner = stored(inner, "inner")
        far = inner.where((F.col("node.level") >= reach) | (F.col("up.tree") == TOP)).select(
            F.col("node").alias("up"), F.col("up").alias("next"), F.col("proof").alias("more"))
        far = small(far, far.count(), 100_000)

        def jump(nodes: DataFrame) -> DataFrame:
            rest = [c for c in nodes.columns if c not in ("up", "proof")]
            return nodes.join(far, "up", "left").select(
                *rest, F.coalesce("next", "up").alias("up"),
                F.when(F.col("more").isNull(), F.col("proof")).otherwise(F.concat("proof", "more")).alias("proof"))

        inner, outer = jump(inner), jump(outer)
        reach *= 2
    tops = subroots.select("tree", _hex(F.col("digest")).alias("subroot"))
    return outer.select("row.*", F.col("node.tree").alias("tree"), "proof").join(small(tops, count), "tree").select(
        *(c for c in leaves.columns if c not in ("subroot", "root", "proof")),
        "subroot", F.lit(root["digest"].hex()).alias("root"), "proof")
