"""Encode and decode texts with a SentencePiece model on the ``tokenizers`` library.

The model file is read as it is: its pieces and scores, its normaliser, the
metaspace marker for blanks and byte fallback are rebuilt, for unigram and BPE
models. Batches are encoded by several threads, outside Python's lock.
"""

from __future__ import annotations

import codecs
import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

BLANK = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


def _fields(data: memoryview) -> Iterator[tuple[int, int | memoryview]]:
    """(field number, value) of one protobuf message: a number, or the bytes of a fixed or length-delimited value."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        kind = key & 7
        if kind == 0:
            yield key >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(kind) or number()
        yield key >> 3, data[at : at + size]
        at += size


@dataclass
class PieceModel:
    """What a SentencePiece model file says."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)  # text, score, kind
    algorithm: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    trim_blanks: bool = True
    unknown: int = 0
    unknown_text: str = " \u2047 "

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        model = cls()
        for number, value in _fields(memoryview(data)):
            if number == 1:
                text, score, kind = "", 0.0, NORMAL
                for n, v in _fields(value):
                    if n == 1:
                        text = bytes(v).decode()
                    elif n == 2:
                        score = struct.unpack("<f", v)[0]
                    elif n == 3:
                        kind = v
                model.pieces.append((text, score, kind))
            elif number == 2:
                trainer = dict(_fields(value))
                model.algorithm = trainer.get(3, UNIGRAM)
                model.byte_fallback = bool(trainer.get(35, 0))
                if 44 in trainer:
                    model.unknown_text = bytes(trainer[44]).decode()
            elif number == 3:
                normaliser = dict(_fields(value))
                model.charsmap = bytes(normaliser.get(2, b""))
                model.dummy_prefix = bool(normaliser.get(3, 1))
                model.trim_blanks = bool(normaliser.get(4, 1))
        model.unknown = next((i for i, p in enumerate(model.pieces) if p[2] == UNKNOWN), 0)
        return model


def _merges(model: PieceModel) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, best score of the third first."""
    usable = {text: (-score, i) for i, (text, score, kind) in enumerate(model.pieces) if kind in (NORMAL, USER_DEFINED)}
    joins = []
    for text, rank in usable.items():
        for cut in range(1, len(text)):
            left, right = text[:cut], text[cut:]
            if left in usable and right in usable:
                joins.append((rank, usable[left][1], usable[right][1], left, right))
    return [(left, right) for *_, left, right in sorted(joins)]


def build_tokenizer(data: bytes) -> Tokenizer:
    """A tokenizer that gives the ids of the SentencePiece model file ``data``."""
    model = PieceModel.parse(data)
    if model.algorithm == UNIGRAM:
        core = models.Unigram([(t, s) for t, s, _ in model.pieces], model.unknown, model.byte_fallback)
    elif model.algorithm == BPE:
        vocab = {text: i for i, (text, _, _) in enumerate(model.pieces)}
        core = models.BPE(
            vocab, _merges(model), unk_token=model.pieces[model.unknown][0], fuse_unk=True, byte_fallback=model.byte_fallback
        )
    else:
        raise ValueError(f"SentencePiece models of type {model.algorithm} are not supported")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.trim_blanks:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if model.dummy_prefix:
        steps.append(normalizers.Prepend(BLANK))
    steps.append(normalizers.Replace(" ", BLANK))
    tokenizer.normalizer = normalizers.Sequence(steps)
    if not any(re.search(f"[^{BLANK}]{BLANK}", text) for text, _, kind in model.pieces if kind in (NORMAL, USER_DEFINED)):
        # no piece reaches over the start of a word, so words can be encoded, and remembered, one by one
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{BLANK}+[^{BLANK}]*|[^{BLANK}]+"), "isolated")
    own = [text for text, _, kind in model.pieces if kind == USER_DEFINED]
    if own:
        tokenizer.add_tokens([AddedToken(text, normalized=True) for text in own])
    steps = [decoders.Replace(BLANK, " "), decoders.ByteFallback(), decoders.Fuse()]
    tokenizer.decoder = decoders.Sequence(steps + ([decoders.Strip(" ", 1, 0)] if model.dummy_prefix else []))
    return tokenizer


def _mark_every_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "\ufffd" * (error.end - error.start), error.end


codecs.register_error("mark_every_byte", _mark_every_byte)


class Decoder:
    """Joins the bytes of pieces, several times faster than decoding piece by piece.

    As in SentencePiece, control pieces give no text, the unknown piece gives the
    model's mark for it, and every byte of broken UTF-8 a replacement mark.
    """

    def __init__(self, data: bytes):
        model = PieceModel.parse(data)
        self.trims = model.dummy_prefix or model.trim_blanks
        self.bytes_of = [self._bytes(text, kind, model) for text, _, kind in model.pieces]
        self.spaced = [kind not in (UNKNOWN, BYTE) and text.startswith(BLANK) for text, _, kind in model.pieces]

    @staticmethod
    def _bytes(text: str, kind: int, model: PieceModel) -> bytes:
        if kind == CONTROL:
            return b""
        if kind == UNKNOWN:
            return model.unknown_text.encode()
        return bytes([int(text[3:5], 16)]) if kind == BYTE else text.replace(BLANK, " ").encode()

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "mark_every_byte")
        first = next((i for i in ids if self.bytes_of[i]), None)
        return text[1:] if self.trims and first is not None and self.spaced[first] else text


PART_BYTES = 1 << 18


def _parts(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """(start, end) of runs of about ``PART_BYTES``: a whole batch of texts, with all its pieces, weighs hundreds of megabytes."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy()) // PART_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
    return zip(cuts, cuts[1:])


def encode_documents(documents: DataFrame, model: bytes, threads: int = 2, verify_rows: int = 16) -> DataFrame:
    """(doc_id, token_ids, n_tokens, round_trip) for every document; a null text counts as empty.

    ``model`` is the content of a SentencePiece model file. ``round_trip`` says whether decoding
    gives the text back. In every batch the first ``verify_rows`` texts are also encoded by the
    SentencePiece library itself, and other ids than its own fail the job.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
        tokenizer = build_tokenizer(shared.value)
        decoder = Decoder(shared.value)
        original = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        for batch in batches:
            for a, b in _parts(batch.column(1)):
                part = [t or "" for t in batch.column(1).slice(a, b - a).to_pylist()]
                ids = [e.ids for e in tokenizer.encode_batch_fast(part, add_special_tokens=False)]
                if a == 0 and original.encode(part[:verify_rows]) != ids[:verify_rows]:
                    raise ValueError("the rebuilt tokenizer and the SentencePiece model disagree")
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(a, b - a),
                        pa.array(ids, pa.list_(pa.int32())),
                        pa.array([len(i) for i in ids], pa.int32()),
                        pa.array([decoder.decode(i) == text for i, text in zip(ids, part)]),
                    ],
                    ["doc_id", "token_ids", "n_tokens", "round_trip"],
                )

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, token_ids array<int>, n_tokens int, round_trip boolean"
    )


def decode_documents(tokens: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, text) from (doc_id, token_ids); null ids give a null text."""
    shared = tokens.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(shared.value)
        for batch in batches:
            texts = [None if i is None else decoder.decode(i) for i in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return tokens.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("token_ids").cast("array<int>")).mapInArrow(
        scan, "doc_id long, text string"
    )
