"""Near-duplicate documents by the Jaccard similarity of their five-word shingles.

MinHash signatures are cut into bands; texts that agree in a band may be similar. The
number of rows in a band and of bands follows from the similarity and the recall asked
for. Texts joined by bands, directly or through others, form clusters; each cluster is
cut into tiles, and every two tiles compare the full shingle sets of their texts. A
comparison returns a count for each text and a few edges, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.shingles import by_bytes, mix, shingles
from cardsentry.llm.sizes import small
from cardsentry.llm.tiles import classes, compare_tiles, spanning
from cardsentry.operators.graph import connected_components
from cardsentry.session import stored

TILE_TEXTS = 400
COLUMNS = 4096


def choose_bands(similarity: float, recall: float, hashes: int = 128) -> tuple[int, int]:
    """``(bands, rows)``: the longest bands that find pairs of ``similarity`` with ``recall``."""
    best = None
    for rows in range(1, hashes + 1):
        bands = ceil(log(1 - recall) / log(1 - similarity ** rows))
        if bands * rows > hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError(f"a recall of {recall} needs more than {hashes} hashes")
    return best


def band_hashes(texts: pa.Array, bands: int, rows: int) -> np.ndarray:
    """``(texts, bands)`` hashes of the signatures' bands; texts without words get zeros."""
    hashed, begin = shingles(texts)
    out = np.zeros((len(texts), bands), np.uint64)
    full = np.flatnonzero(np.diff(begin))
    if len(full):
        for k in range(bands * rows):
            seeds = mix(np.array([2 * k + 1, 2 * k + 2], np.uint64))
            least = np.minimum.reduceat(hashed * (seeds[0] | np.uint64(1)) + seeds[1], begin[full])
            out[full, k // rows] = mix(out[full, k // rows] + least)
    return out


def _jaccard(texts: pa.Array) -> np.ndarray:
    """The similarity of every two texts, from their whole shingle sets."""
    hashed, begin = shingles(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(begin))
    order = np.lexsort((hashed, owner))
    hashed, owner = hashed[order], owner[order]
    new = np.ones(len(hashed), bool)
    new[1:] = (hashed[1:] != hashed[:-1]) | (owner[1:] != owner[:-1])
    hashed, owner = hashed[new], owner[new]
    sizes = np.bincount(owner, minlength=len(texts))
    _, column, uses = np.unique(hashed, return_inverse=True, return_counts=True)
    shared = uses > 1  # the others are in no intersection
    number = np.cumsum(shared) - 1
    keep = shared[column]
    column, owner = number[column[keep]], owner[keep]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(texts), len(texts)), np.float32)
    for at in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [at, at + COLUMNS])
        there = np.zeros((len(texts), min(COLUMNS, int(shared.sum()) - at)), np.float32)
        there[owner[a:b], column[a:b] - at] = 1
        common += there @ there.T
    return common / np.maximum(sizes[:, None] + sizes[None, :] - common, 1)


def _key(text_col: str) -> Column:
    """The hash by which texts that differ in case only are one."""
    return F.xxhash64(F.coalesce(F.lower(text_col), F.lit("")))


def _compared(documents: DataFrame, similarity: float, recall: float, id_col: str,
              text_col: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(id, key)`` of every row, ``(key, copies)`` of every text, and the texts' links."""
    bands, rows = choose_bands(similarity, recall)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in by_bytes(batch.column(2)):
                part = batch.slice(a, b - a)
                hashes = band_hashes(part.column(2), bands, rows)
                ends = pa.array(np.arange(0, hashes.size + 1, bands), pa.int32())
                lists = pa.ListArray.from_arrays(ends, pa.array(hashes.astype(np.int64).ravel()))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), lists], ["id", "key", "bands"])

    text = F.coalesce(F.lower(text_col), F.lit(""))
    source = documents.select(F.col(id_col).alias("id"), _key(text_col).alias("key"), text.alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    signed = stored(source.mapInArrow(sign, f"id {kind}, key long, bands array<long>"), "signed")

    # Equal texts are one from here on.
    texts = stored(signed.where(F.col("bands")[0] != 0).groupBy("key").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands")), "texts")
    met = texts.select("key", F.posexplode("bands").alias("band", "hash"))
    hubs = (met.groupBy("band", "hash").agg(F.min("key").alias("hub"), F.count(F.lit(1)).alias("n"))
            .where("n > 1"))
    pairs = met.join(hubs, ["band", "hash"]).select(F.col("key").alias("src"), F.col("hub").alias("dst"))
    clusters = connected_components(pairs)
    clusters = clusters.select(F.col("vertex").alias("key"), F.col("component").alias("cell"))
    members = stored(clusters.join(texts.select("key", "id", "copies"), "key"), "members")
    wanted = small(members, members.count()).alias("m")
    spelt = (source.alias("s").join(wanted, F.expr("s.key = m.key and s.id <=> m.id"))
             .select("m.key", "m.cell", "m.copies", "s.text").dropDuplicates(["key"]))

    def link(table: pa.Table) -> np.ndarray:
        return _jaccard(table.column("text").combine_chunks()) >= similarity - 1e-6

    compared = stored(compare_tiles(spelt, link, TILE_TEXTS), "links")
    return signed.select("id", "key"), texts.select("key", "copies"), compared


def near_duplicates(documents: DataFrame, similarity: float = 0.8, recall: float = 0.999,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its class and how many documents it is linked with.

    Two documents are linked if the Jaccard similarity of their sets of five-word
    shingles, in lower case, is at least ``similarity``. Candidates are found with the
    given ``recall`` at that very similarity, and more surely above it. A class holds all
    documents that links join, directly or through others.

    Returns the id, ``class_id`` (the smallest id of the class), ``n_links`` (other
    documents linked directly) and ``kept`` (whether it is the class's first). Texts
    without words, null ones too, are linked with none. Rows without an id are classes of
    their own, with a null ``class_id``. Rows that share an id are compared separately.
    """
    rows, texts, compared = _compared(documents, similarity, recall, id_col, text_col)
    return spanning(rows, texts, compared, id_col, "class_id")


def keep_first(documents: DataFrame, similarity: float = 0.8, recall: float = 0.999,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with a single row of each class, see :func:`near_duplicates`.

    The row with the smallest id stays; one without an id only if the whole class has
    none. Rows are told apart by id and text, so shared and missing ids do no harm.
    """
    rows, texts, compared = _compared(documents, similarity, recall, id_col, text_col)
    told = stored(classes(texts, compared).select("key", "class"), "classes")
    me = F.struct(F.col("id").isNull().alias("none"), "id", "key")
    found = stored(rows.join(small(told, told.count()), "key").groupBy("class", "id", "key")
                   .agg(F.count(F.lit(1)).alias("n")), "found")
    first = found.groupBy("class").agg(F.min(me).alias("first"))
    judged = found.join(first, "class").select(
        F.col("id").alias("_id"), F.col("key").alias("_key"), "n", me.eqNullSafe(F.col("first")).alias("kept"))
    judged = stored(judged.where(~F.col("kept") | (F.col("n") > 1)), "judged")

    same = F.col(id_col).eqNullSafe(F.col("_id")) & (_key(text_col) == F.col("_key"))
    left = documents.join(small(judged, judged.count()), same, "left_anti")
    repeated = judged.where("kept").select("_id", "_key")
    n = repeated.count()
    if n:
        once = documents.join(small(repeated, n), same).dropDuplicates(["_id", "_key"])
        left = left.unionByName(once.select(documents.columns))
    return left
