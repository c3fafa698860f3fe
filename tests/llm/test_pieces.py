"""Encoding against the sentencepiece library, and exact round trips."""

from __future__ import annotations

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsentry.llm.pieces import PieceCodec, default_model, encode_documents

TEXTS = ["Hello world", " two  spaces ", "line one\nline two\n\n", "é ß 漢字 𝄞 ▁ x", "\t\r\n", "a" * 3000,
         "The quick brown fox, 12345 times!", "   ", "\n", "x▁▁ y"]


@pytest.fixture(scope="module")
def codec():
    return PieceCodec.load(default_model())


@pytest.fixture(scope="module")
def viterbi_library():
    """The library with the same pieces and scores, set to search for the best score too."""
    model = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    with open(default_model(), "rb") as f:
        model.ParseFromString(f.read())
    model.trainer_spec.model_type = 1
    return sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())


def test_same_pieces_as_the_library(codec, viterbi_library):
    for text in TEXTS:
        if "▁" not in text:
            assert list(codec.encode(text)) == viterbi_library.encode(text), text


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"])))
def test_round_trip(codec, text):
    assert codec.decode(codec.encode(text)) == text


def test_documents(documents):
    rows = encode_documents(documents([None, "", *TEXTS, "word " * 20000])).collect()
    got = {r["doc_id"]: r for r in rows}
    assert all(r["round_trip"] for r in rows) and len(rows) == len(TEXTS) + 3
    assert (got[0]["pieces"], got[0]["n_pieces"]) == (None, 0) and got[1]["pieces"] == []
    assert encode_documents(documents([]), default_model()).count() == 0
