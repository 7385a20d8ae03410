"""Token ids equal those of the SentencePiece library, and decode to the text."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from rows import ODD, documents, words

from vellum.llm import pieces


@pytest.fixture(scope="module")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def test_parity_and_round_trip(spark, model):
    docs = documents(spark, [*ODD, "  two  blanks ", "a\nb\tc\u0000", "<s> </s> <unk> <0x41>", words(1, 3000)])
    original = sentencepiece.SentencePieceProcessor(model_proto=model)
    tokens = pieces.encode_documents(docs, model)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in tokens.collect():
        assert row.token_ids == original.encode(texts[row.doc_id])
        assert row.n_tokens == len(row.token_ids) and row.round_trip
    assert {r.doc_id: r.text for r in pieces.decode_documents(tokens, model).collect()} == texts


def test_any_ids_decode_as_in_sentencepiece(model):
    original, decoder = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.Decoder(model)
    draw = random.Random(5)
    low = range(min(300, original.vocab_size()))  # unknown, control and byte pieces come first
    for _ in range(3000):
        ids = [draw.choice(low) if draw.random() < 0.6 else draw.randrange(original.vocab_size()) for _ in range(draw.randint(0, 6))]
        assert decoder.decode(ids) == original.decode(ids), ids


def test_texts_are_encoded_a_few_at_a_time():
    texts = pa.array(["x" * 2000, None, "é" * 500] * 1000 + ["y" * (3 * pieces.PART_BYTES)] + ["z"])
    parts = list(pieces._parts(texts))
    assert [i for a, b in parts for i in range(a, b)] == list(range(len(texts)))
    sizes = [sum(len((t or "").encode()) for t in texts.slice(a, b - a).to_pylist()) for a, b in parts if b <= 3000]
    assert len(sizes) > 5 and max(sizes) <= pieces.PART_BYTES + 2000
    assert list(pieces._parts(pa.array([], pa.string()))) == [(0, 0)]


def _field(number, kind, data):
    return bytes([number << 3 | kind]) + (bytes([len(data)]) if kind == 2 else b"") + data


def test_unigram_models_take_the_best_scores():
    import struct

    # a made-up model: unknown piece, then pieces with scores; "ab" + "c" beats "a" + "bc"
    scored = [("<unk>", 0.0, 2), ("▁", -2.0, 1), ("a", -3.0, 1), ("ab", -2.5, 1), ("bc", -3.5, 1), ("c", -2.0, 1)]
    data = b"".join(
        _field(1, 2, _field(1, 2, t.encode()) + _field(2, 5, struct.pack("<f", s)) + _field(3, 0, bytes([k]))) for t, s, k in scored
    )
    tokenizer = pieces.build_tokenizer(data + _field(2, 2, _field(3, 0, b"\1")))
    assert tokenizer.encode("abc", add_special_tokens=False).ids == [1, 3, 5]
