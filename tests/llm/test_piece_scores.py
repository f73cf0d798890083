"""Piece ids against the SentencePiece library and against fewest-pieces search."""

from __future__ import annotations

import random
import struct

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tractml.llm.pieces import SPACE, PieceModel, encoded
from tractml.llm.queries import piece_model

UNKNOWN, CONTROL, BYTE = 2, 3, 6


def _field(number: int, content: bytes) -> bytes:
    size, head = len(content), bytes([number << 3 | 2])
    while size > 127:
        head, size = head + bytes([size & 127 | 128]), size >> 7
    return head + bytes([size]) + content


def unigram_file(pieces: dict[str, float]) -> bytes:
    """A model file with given log-probabilities, for all texts over the pieces' letters."""
    rows = [("<unk>", 0.0, UNKNOWN), ("<s>", 0.0, CONTROL), ("</s>", 0.0, CONTROL),
            *((f"<0x{b:02X}>", 0.0, BYTE) for b in range(256)), *((p, s, 1) for p, s in pieces.items())]
    out = b"".join(_field(1, _field(1, p.encode()) + b"\x15" + struct.pack("<f", s) + bytes([0x18, kind]))
                   for p, s, kind in rows)
    # Unigram with byte fallback; a space mark is put first and no space is dropped.
    return out + _field(2, b"\x18\x01" + b"\x98\x02\x01") + _field(3, b"\x18\x01\x20\x00\x28\x01")


@pytest.fixture(scope="module")
def unigram():
    rng = random.Random(7)
    pieces = {c: -6 - rng.random() for c in f"abcd{SPACE}"}
    while len(pieces) < 80:
        piece = "".join(rng.choices("abcd", k=rng.randint(1, 4)))
        pieces.setdefault(rng.choice(["", SPACE]) + piece, -2 - 7 * rng.random())
    return unigram_file(pieces)


def test_unigram_ids_and_n_best_equal_the_library(unigram):
    library, model, rng = SentencePieceProcessor(model_proto=unigram), PieceModel(unigram), random.Random(8)
    for _ in range(200):
        text = "".join(rng.choices("abcd ", [4, 4, 3, 3, 2], k=rng.randint(1, 30)))
        found = model.n_best(SPACE + text.replace(" ", SPACE), 5)
        wanted = library.nbest_encode_as_ids(text, 5)
        scores = [sum(map(library.get_score, ids)) for ids in wanted]
        assert np.allclose([score for score, _ in found], scores), text
        best = model.encode([text])[0].tolist()
        assert best == library.encode(text) or np.isclose(scores, scores[0]).sum() > 1, text
        assert np.isclose(sum(map(library.get_score, best)), scores[0]), text
        # The same pieces in another order score the same, and either may come first.
        for (_, ids), score, other in zip(found, scores, wanted):
            if np.isclose(scores, score).sum() == 1 and score > scores[-1]:
                assert ids == other, text


def test_merged_vocabulary_needs_no_more_pieces_than_its_merges(spark, sf0001):
    with open(piece_model(), "rb") as file:
        model = file.read()
    texts = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect() if r.text]
    texts += ["the the", "a", "  two  spaces ", "line\n\nline", "é漢\U0001f600"]
    ids, library = PieceModel(model).encode(texts), SentencePieceProcessor(model_proto=model).encode(texts)
    assert all(len(a) <= len(b) for a, b in zip(ids, library))
    assert ids[-5].tolist() == library[-5]


def test_next_best_segmentations_of_texts_equal_a_search_over_the_whole(spark, unigram, tmp_path):
    (tmp_path / "unigram.model").write_bytes(unigram)
    model, rng = PieceModel(unigram), random.Random(9)
    texts = ["".join(rng.choices("abcd \n漢", [9, 9, 9, 9, 6, 1, 1], k=rng.choice([1, 5, 30, 90]))) for _ in range(100)]
    texts += ["a" * 100 + " b", "", "ab ab ab ab"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in encoded(docs, str(tmp_path / "unigram.model"), 4).collect():
        found = [(0.0, row.ids)]
        for loss, changes in row.next_best:
            ids = list(row.ids)
            for first, n, other in sorted(changes, reverse=True):
                ids[first:first + n] = other
            found.append((loss, ids))
        # Segments are searched apart, but no piece of this vocabulary crosses their ends.
        wanted = model.n_best(SPACE + texts[row.doc_id].replace(" ", SPACE), 4) if texts[row.doc_id] else [(0.0, [])]
        assert np.allclose([loss for loss, _ in found], [wanted[0][0] - score for score, _ in wanted])
        assert len({tuple(ids) for _, ids in found}) == len(found)
        assert all(model.decode(np.array(ids)) == texts[row.doc_id] for _, ids in found)
