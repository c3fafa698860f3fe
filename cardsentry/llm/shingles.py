"""Hashed word shingles of many texts at once, on Arrow's own buffers."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
BASE = 0x9E3779B97F4A7C15
BATCH_BYTES = 2_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    up, down = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def by_bytes(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``BATCH_BYTES`` of text each, one row at least."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + BATCH_BYTES, "right")) - 1)
        yield at, min(to, len(texts))
        at = to


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of five words, and where each text's begin (one more at the end).

    Words are what blanks (characters up to the space) part. A text of one to four words
    is a single shingle; a null text or one without words has none.
    """
    texts = texts.fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    none = np.zeros(0, np.uint64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    letter = np.zeros(len(data) + 2, bool)
    letter[1:-1] = data > 32
    cut = np.zeros(len(data) + 1, bool)
    cut[ends] = True
    starts = np.flatnonzero(letter[1:-1] & (~letter[:-2] | cut[:-1]))
    stops = np.flatnonzero(letter[1:-1] & (~letter[2:] | cut[1:])) + 1
    first = np.searchsorted(starts, ends)  # each text's first word
    if not len(starts):
        return none, first
    up, down = _powers(1 << int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    words = mix((sums[stops] - sums[starts]) * down[starts])

    n = np.diff(first)
    text = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(words)) - first[text]
    # A word's weight is its place in the shingle; short texts are summed as they are.
    weights = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)
    made = np.where(n >= SHINGLE_WORDS, n - SHINGLE_WORDS + 1, np.minimum(n, 1))
    begin = np.concatenate([[0], np.cumsum(made)])
    out = np.zeros(begin[-1], np.uint64)
    whole = np.flatnonzero(place <= (n - SHINGLE_WORDS)[text])
    total = np.zeros(len(whole), np.uint64)
    for k in range(SHINGLE_WORDS):
        total += words[whole + k] * weights[k]
    out[begin[text[whole]] + place[whole]] = total
    short = np.flatnonzero((n < SHINGLE_WORDS)[text])
    np.add.at(out, begin[text[short]], words[short] * weights[place[short]])
    return mix(out), begin
