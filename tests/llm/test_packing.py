"""Packed sequences against the tokenizer itself and a plain first fit."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardsentry.llm import packing
from cardsentry.llm.packing import Encoder, default_vocabulary, first_fit, pack_documents


@pytest.fixture(scope="module")
def tokenizer():
    made = Tokenizer.from_file(default_vocabulary())
    made.encode_special_tokens = True
    return made


def test_first_fit_equals_trying_every_bin():
    rnd = random.Random(3)
    for _ in range(50):
        sizes = sorted((rnd.randrange(1, 100) for _ in range(rnd.randrange(1, 40))), reverse=True)
        free, want = [], []
        for size in sizes:
            at = next((i for i, f in enumerate(free) if f >= size), len(free))
            if at == len(free):
                free.append(100)
            free[at] -= size
            want.append(at)
        assert first_fit(sizes, 100) == want
    assert first_fit([], 100) == []


with open(default_vocabulary(), encoding="utf-8") as file:
    ENCODER = Encoder(file.read())


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from(" \n\t ab'sSé²1٣_,.дß中\U0001f600́"), max_size=30))
def test_known_words_give_the_tokenizers_ids(tokenizer, text):
    want = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert ENCODER.encode([text]) == [want]


def test_every_token_lies_in_one_piece(spark, documents, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_BYTES", 20_000)
    rnd = random.Random(5)
    texts = ["".join(rnd.choices("abc de,f\n", k=rnd.randrange(0, 900))) for _ in range(150)]
    texts += [None, "", "<|endoftext|>", "word " * 9000, "same text", "same text"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "no id"), (3, texts[3])]
    docs = documents(rows).selectExpr("*", "'x' as ids", "0 as `group`", "1 as start")
    pieces = defaultdict(list)
    sequences = defaultdict(list)
    for r in pack_documents(docs, room=256).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for key in {k for k, _ in rows}:
        wanted = [np.append(tokenizer.encode(t or "", add_special_tokens=False).ids, 1) for k, t in rows if k == key]
        found = sorted(pieces[key], key=lambda r: r["start"])
        assert {r["doc_tokens"] for r in found} == {len(wanted[0])}
        starts = sorted({r["start"]: r for r in found}.items())
        assert np.concatenate([np.frombuffer(r["ids"], "<u4") for _, r in starts]).tolist() == wanted[0].tolist()
        assert len(found) == len(starts) * len(wanted)
    lengths = []
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at <= 256
        lengths.append(at)
    assert sum(256 - n for n in lengths) < 0.05 * sum(lengths)


def test_no_documents(documents):
    assert pack_documents(documents([])).collect() == []
