"""Packing documents into token sequences of one length.

Documents are dealt into groups of bounded size by a hash, so that a group mixes documents
of every kind. Each group is packed by itself: a document's whole sequences are cut off
first, and what is left of it goes, largest first, into the first sequence with room. A
tournament tree over the sequences' free room finds that one in logarithmic time.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

GROUP_BYTES = 4 << 20
KNOWN_UNITS = 1_000_000
PIECE = {"id": None, "start": pa.int64(), "length": pa.int64(), "ids": pa.binary(), "doc_tokens": pa.int64(),
         "sequence_id": pa.int64(), "offset": pa.int64()}
# A run of Latin letters with the blank before it, or anything up to the next blank that a
# word follows. Byte-level vocabularies never join characters across these borders.
UNIT = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏ]++(?!\w)|(?s:.)[^ ]*(?: (?!\S)[^ ]*)*")


def first_fit(sizes: list[int], room: int) -> list[int]:
    """The bin of each size: the first with room for it, in the order given."""
    width = 1 << max(0, len(sizes) - 1).bit_length()
    free = [room] * (2 * width)  # node i has the most room below it; its children are 2i and 2i + 1
    bins = []
    for size in sizes:
        at = 1
        while at < width:
            at *= 2
            if free[at] < size:
                at += 1
        bins.append(at - width)
        free[at] -= size
        while at > 1:
            at //= 2
            free[at] = max(free[2 * at], free[2 * at + 1])
    return bins


class Encoder:
    """Token ids of texts, with the ids of known words kept at hand."""

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.encode_special_tokens = True  # their names in a text are text
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        units = [UNIT.findall(text) for text in texts]
        new = list(set().union(*units).difference(self._known))
        if len(self._known) + len(new) > KNOWN_UNITS:
            self._known.clear()
            new = list(set().union(*units))
        for unit, found in zip(new, self._tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self._known[unit] = np.array(found.ids, "<u4").tobytes()
        return [b"".join(map(self._known.__getitem__, some)) for some in units]


@lru_cache(1)
def _encoder(vocabulary: str) -> Encoder:
    return Encoder(vocabulary)


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(documents: DataFrame, vocabulary_path: str | None = None, room: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut the documents' tokens into pieces and place them in sequences of ``room`` tokens.

    A document is its text's ids, then ``end_id``; a null text counts as empty. Returns a row
    per piece: the id, ``start`` (its document's tokens before it), ``length``, ``ids``
    (little-endian unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset``
    (place in the sequence, which has no gaps). Only a sequence's end may lack tokens.

    Repeated rows are packed as often as they occur. Other columns are not read. Every task
    holds one group at a time: about ``GROUP_BYTES`` of text, or one longer document.
    """
    with open(vocabulary_path or default_vocabulary(), encoding="utf-8") as file:
        vocabulary = file.read()
    rows = documents.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = -(-total // GROUP_BYTES) or 1

    def pack(table: pa.Table) -> pa.Table:
        end = np.array([end_id], "<u4").tobytes()
        coded = [ids + end for ids in _encoder(vocabulary).encode(table.column("text").to_pylist())]
        docs = [(len(ids) // 4, ids, key) for ids, key in zip(coded, table.column("id").to_pylist())]
        # Ties are broken by content, so that a task that runs again packs alike.
        docs.sort(key=lambda doc: (-(doc[0] % room), doc[1], str(doc[2])))
        bins = iter(first_fit([n % room for n, _, _ in docs if n % room], room))
        used: defaultdict[int, int] = defaultdict(int)
        whole = len(docs)  # whole sequences are numbered after all bins
        out: dict[str, list] = {name: [] for name in PIECE}
        for n, ids, key in docs:
            for start in range(0, n, room):
                length = min(room, n - start)
                if length < room:
                    at = next(bins)
                else:
                    at = whole = whole + 1
                for column, value in zip(out.values(), (
                        key, start, length, ids[4 * start:4 * (start + length)], n, at, used[at])):
                    column.append(value)
                used[at] += length
        first = table.column("group")[0].as_py() << 32
        out["sequence_id"] = [first + at for at in out["sequence_id"]]
        return pa.table(out, schema=pa.schema([("id", table.schema.field("id").type), *list(PIECE.items())[1:]]))

    kind = rows.schema["id"].dataType.simpleString()
    grouped = rows.withColumn("group", F.pmod(F.xxhash64("id", "text"), F.lit(groups)))
    return (grouped.groupBy("group").applyInArrow(
        pack, f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
        .withColumnRenamed("id", id_col))
