"""SentencePiece encoding and decoding with a given vocabulary.

An Aho-Corasick automaton over all pieces reads a text once. At each character it names
every piece that ends there, and each may improve the best score known for that place
(Viterbi's algorithm); the best path back from the end is the encoding.

No piece spans a word's end, so words are encoded one by one and frequent ones remembered.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
KNOWN_WORDS = 400_000
ROWS_PER_BATCH = 256


class PieceCodec:
    """Encodes texts to piece ids and back.

    ``pieces`` are ``(id, piece, score)``, ``byte_ids`` the ids of the 256 byte pieces,
    which spell characters that no piece has. Decoding gives back every text exactly.
    """

    def __init__(self, pieces: list[tuple[int, str, float]], byte_ids: list[int]):
        self.pieces, self.byte_ids = pieces, byte_ids
        self._ready = False

    @classmethod
    def load(cls, path: str) -> PieceCodec:
        """Read a ``.model`` file."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        return cls([(i, model.id_to_piece(i), model.get_score(i)) for i in ids
                    if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))],
                   [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def __getstate__(self) -> dict:
        return {"pieces": self.pieces, "byte_ids": self.byte_ids, "_ready": False}

    def _prepare(self) -> None:
        self._automaton = ahocorasick.Automaton()
        for i, piece, score in self.pieces:
            self._automaton.add_word(piece, (len(piece), i, score))
        self._automaton.make_automaton()
        self._single = {p for _, p, _ in self.pieces if len(p) == 1}
        self._unknown = min(s for _, _, s in self.pieces) - 10
        self._text = {i: p.replace(SPACE, " ") for i, p, _ in self.pieces}
        self._byte = {i: b for b, i in enumerate(self.byte_ids)}
        across = any(re.search(f"[^{SPACE}]{SPACE}|\n", p) for _, p, _ in self.pieces)
        self._words = re.compile(r"(?s).+" if across else f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
        self._known: dict[str, array] = {}
        self._ready = True

    def _encode_word(self, word: str) -> array:
        ends = self._automaton.iter(word)
        if not self._single.issuperset(word):
            strange = [(i, (1, -1, self._unknown)) for i, c in enumerate(word) if c not in self._single]
            ends = sorted([*ends, *strange], key=lambda e: e[0])
        best = [-1e300] * len(word) + [0.0]  # the place before the first character is the last
        last = [None] * len(word)
        for end, edge in ends:
            score = best[end - edge[0]] + edge[2]
            if score > best[end]:
                best[end], last[end] = score, edge
        out, at = [], len(word)
        while at:
            n, piece, _ = last[at - 1]
            out += [piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(word[at - 1].encode())]
            at -= n
        return array("i", reversed(out))

    def encode(self, text: str) -> array:
        """Piece ids of the whole text; an empty text has none."""
        if not self._ready:
            self._prepare()
        ids = array("i")
        if not text:
            return ids
        known = self._known
        # The mark that stands for a space is itself spelt in bytes where a text has it.
        for i, part in enumerate((" " + text).split(SPACE)):
            if i:
                ids.extend(self.byte_ids[b] for b in SPACE.encode())
            for word in self._words.findall(part.replace(" ", SPACE)):
                found = known.get(word)
                if found is None:
                    found = self._encode_word(word)
                    if len(known) >= KNOWN_WORDS:
                        known.clear()
                    if len(word) < 40:
                        known[word] = found
                ids += found
        return ids

    def decode(self, ids) -> str:
        """The text of piece ids."""
        if not self._ready:
            self._prepare()
        text = self._text
        try:
            return "".join([text[i] for i in ids])[1:]
        except KeyError:
            data = b"".join([text[i].encode() if i in text else bytes([self._byte[i]]) for i in ids])
            return data.decode(errors="replace")[1:]


def default_model() -> str:
    """The model file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(documents: DataFrame, model_path: str | None = None, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Each document's piece ids: the id, ``pieces``, ``n_pieces`` and ``round_trip``.

    ``round_trip`` says whether decoding gave the very same text. A null text has null
    pieces, an empty one none; both count 0 and hold. The vocabulary is read once where
    the job is planned and sent along. Repeated rows give repeated results.
    """
    codec = PieceCodec.load(model_path or default_model())
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_PER_BATCH):
                batch = whole.slice(at, ROWS_PER_BATCH)
                pieces, same = [], []
                for text in batch.column(1):
                    text = text.as_py()
                    ids = None if text is None else codec.encode(text)
                    pieces.append(ids)
                    same.append(ids is None or codec.decode(ids) == text)
                flat = array("i")
                ends = [0]
                for ids in pieces:
                    flat += ids or array("i")
                    ends.append(len(flat))
                lists = pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.Array.from_buffers(pa.int32(), len(flat), [None, pa.py_buffer(flat)]),
                    mask=pa.array([p is None for p in pieces]))
                yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(same)],
                                                 ["id", "pieces", "round_trip"])

    kind = rows.schema["id"].dataType.simpleString()
    coded = rows.mapInArrow(encode, f"id {kind}, pieces array<int>, round_trip boolean")
    return coded.select(F.col("id").alias(id_col), "pieces",
                        F.coalesce(F.size("pieces"), F.lit(0)).alias("n_pieces"), "round_trip")
