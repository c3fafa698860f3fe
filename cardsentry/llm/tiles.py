"""All comparisons within cells of any size, without listing pairs.

A cell's items are dealt into tiles of bounded size, and every two tiles of a cell meet
in one task. It returns for each item the number of items linked with it, and one edge
to the first item of its group there, which is enough to join groups across tasks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.sizes import small
from cardsentry.operators.graph import connected_components
from cardsentry.session import stored


def groups(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix the first row that links lead to."""
    first = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        least = np.where(linked, first[None, :], len(first)).min(axis=1)
        least = least[least]
        if (least == first).all():
            return first
        first = least


def compare_tiles(items: DataFrame, link: Callable[[pa.Table], np.ndarray], tile_items: int) -> DataFrame:
    """``(key, links, other)`` for every item and comparison in which it has a link.

    ``items`` have ``key`` (distinct long), ``cell``, ``copies`` and what ``link`` reads.
    ``link`` gives the boolean matrix of which of a table's items are linked. ``links``
    counts linked items with their copies; ``other`` is an item of the same group.
    """
    # Only cells of several tiles are looked up, so a large cell's items spread before they move.
    large = stored(items.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / tile_items).cast("int").alias("tiles"))
                   .where("tiles > 1"), "large-cells")
    dealt = (items.join(small(large, large.count()), "cell", "left")
             .withColumn("tiles", F.coalesce("tiles", F.lit(1)))
             .withColumn("tile", F.pmod(F.xxhash64("key"), F.col("tiles")).cast("int"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .withColumn("low", F.least("tile", "with")).withColumn("high", F.greatest("tile", "with"))
             .drop("with", "tiles"))

    def compare(table: pa.Table) -> pa.Table:
        key, tile = table.column("key").to_numpy(), table.column("tile").to_numpy()
        linked = np.array(link(table))
        np.fill_diagonal(linked, False)
        if table.column("low")[0] != table.column("high")[0]:
            linked &= tile[:, None] != tile[None, :]  # each tile by itself is another task's
        n = linked @ table.column("copies").to_numpy().astype(np.float64)
        some = linked.any(axis=1)
        return pa.table({"key": key[some], "links": n[some].astype(np.int64), "other": key[groups(linked)][some]})

    return dealt.groupBy("cell", "low", "high").applyInArrow(compare, "key long, links long, other long")


def classes(texts: DataFrame, compared: DataFrame) -> DataFrame:
    """``(key, class, n_links)`` of every text that has copies or links.

    ``texts`` have the ``copies`` of each ``key``, ``compared`` comes from :func:`compare_tiles`.
    """
    joined = connected_components(compared.select(F.col("key").alias("src"), F.col("other").alias("dst")))
    links = compared.groupBy("key").agg(F.sum("links").alias("links"))
    return (texts.join(links, "key", "left").join(joined.withColumnRenamed("vertex", "key"), "key", "left")
            .where((F.col("copies") > 1) | F.col("component").isNotNull())
            .select("key", F.coalesce("component", "key").alias("class"),
                    (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))


def spanning(rows: DataFrame, texts: DataFrame, compared: DataFrame, id_col: str, class_col: str) -> DataFrame:
    """Classes of linked rows: the id, ``class_col``, ``n_links`` and ``kept``.

    ``rows`` have ``id`` and ``key`` (null or unknown: linked with none), ``texts`` the
    ``copies`` of each ``key``, ``compared`` comes from :func:`compare_tiles`.
    """
    told = classes(texts, compared)
    told = small(told, told.count())
    placed = rows.join(told, "key", "left")
    first = placed.where(F.col("class").isNotNull()).groupBy("class").agg(F.min("id").alias("first"))
    placed = placed.join(small(first, first.count()), "class", "left")
    owner = F.when(F.col("id").isNotNull(), F.coalesce("first", "id"))
    return placed.select(F.col("id").alias(id_col), owner.alias(class_col),
                         F.coalesce("n_links", F.lit(0)).alias("n_links"),
                         F.coalesce(owner == F.col("id"), F.lit(True)).alias("kept"))
