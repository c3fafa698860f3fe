"""Near-duplicate embeddings by cosine, compared along their principal axes.

All vectors are scaled to length one and turned so that their axes come in order of the
variance they carry. A comparison then adds up the leading axes first. What the others
can still add is at most the product of the two vectors' remaining lengths, so most pairs
are settled after a few axes. For the same reason two vectors that are far apart on the
first axis alone are never brought together.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.tiles import compare_tiles, spanning
from cardsentry.session import stored

TILE_VECTORS = 800
STEPS = (8, 16, 32)
ROUNDING = 1e-9


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """A list column whose lists all have ``size`` values."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _units(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, by their largest value first so that no square overflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each length of ``vector`` the orthogonal axes, by falling variance of all rows."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = batch.column(0).value_lengths().to_numpy()
            for size in set(sizes.tolist()):
                units = _units(_matrix(batch.column(0).filter(pa.array(sizes == size)), size))
                sums[size] = sums.get(size, 0) + units.T @ units
        for size, total in sums.items():
            yield pa.RecordBatch.from_pydict({"size": np.full(size * size, size, np.int32),
                                              "at": np.arange(size * size, dtype=np.int32), "total": total.ravel()})

    summed = (vectors.select("vector").mapInArrow(products, "size int, at int, total double")
              .groupBy("size", "at").agg(F.sum("total").alias("total")).toPandas())
    return {int(size): np.linalg.eigh(part.sort_values("at")["total"].to_numpy().reshape(size, size))[1][:, ::-1]
            for size, part in summed.groupby("size")}


def linked_units(turned: np.ndarray, vectors: np.ndarray, least: float) -> np.ndarray:
    """Which rows have a cosine of ``least`` or more, by growing partial products.

    ``turned`` are the unit rows along the principal axes, ``vectors`` the rows as given;
    these decide where rounding could.
    """
    n, size = turned.shape
    tail = np.sqrt(np.maximum(np.cumsum((turned * turned)[:, ::-1], axis=1)[:, ::-1], 0))
    alive, dot, at = np.ones((n, n), bool), np.zeros((n, n)), 0
    for to in [*(s for s in STEPS if s < size), size]:
        part = turned[:, at:to]
        if alive.mean() > 0.05:
            dot += part @ part.T
        else:
            i, j = np.nonzero(alive)
            dot[i, j] += np.einsum("ij,ij->i", part[i], part[j])
        rest = tail[:, to] if to < size else np.zeros(n)
        alive &= dot + rest[:, None] * rest[None, :] >= least - ROUNDING
        at = to
    i, j = np.nonzero(alive & (dot < least + ROUNDING))
    units = _units(vectors)
    alive[i, j] = np.einsum("ij,ij->i", units[i], units[j]) >= least
    return alive | alive.T


def near_vectors(embeddings: DataFrame, least: float = 0.98, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per vector: its links to vectors of the same label and its component.

    Two vectors are linked if their labels are equal and not null, they have the same
    length, and their cosine in double precision is at least ``least``. A vector that is
    null, empty or all zeros, or that holds a null or a value that is not finite, is linked
    with nothing.

    Returns the id, ``n_links``, ``component_id`` (the smallest id that links lead to, its
    own included) and ``kept`` (whether that is its own). Repeated rows are linked.
    """
    vector = F.col(vector_col).cast("array<double>")
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = F.col(label_col).isNotNull() & whole & F.exists(vector, lambda x: x != 0)
    rows = embeddings.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                             F.when(valid, vector).alias("vector"))
    rows = rows.withColumn("key", F.when(F.col("vector").isNotNull(), F.xxhash64("label", "vector")))
    # Equal vectors of a label are one from here on.
    distinct = stored(rows.where("key is not null").groupBy("key").agg(
        F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")), "vectors")
    axes = principal_axes(distinct)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            sizes = vectors.value_lengths().to_numpy()
            for size in set(sizes.tolist()):
                part = batch.filter(pa.array(sizes == size))
                turned = _units(_matrix(part.column("vector"), size)) @ axes[size]
                ends = pa.array(np.arange(0, turned.size + 1, size), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(ends, pa.array(turned.ravel()))],
                    [*part.schema.names, "turned"])

    kind = distinct.schema["label"].dataType.simpleString()
    turned = distinct.mapInArrow(turn, f"key long, copies long, label {kind}, vector array<double>, turned array<double>")
    # Linked unit vectors lie no farther apart than this, on any axis. So slices of that
    # width along the first axis meet themselves and the next one only.
    width = sqrt(2 - 2 * least) * 1.000001
    slice_ = F.floor(F.col("turned")[0] / width)
    met = (turned.select("*", F.posexplode(F.array(slice_, slice_ - 1)).alias("upper", "slice"))
           .select("key", "copies", "vector", "turned", "upper",
                   F.xxhash64("label", F.size("vector"), "slice").alias("cell")))

    def link(table: pa.Table) -> np.ndarray:
        size = len(table.column("turned")[0])
        linked = linked_units(_matrix(table.column("turned"), size), _matrix(table.column("vector"), size), least)
        upper = table.column("upper").to_numpy().astype(bool)
        return linked & ~(upper[:, None] & upper[None, :])  # those two meet in their own slice

    compared = stored(compare_tiles(met, link, TILE_VECTORS), "links")
    placed = spanning(rows.select("id", "key"), distinct.select("key", "copies"), compared, id_col, "component_id")
    return placed.select(id_col, "n_links", "component_id", "kept")
