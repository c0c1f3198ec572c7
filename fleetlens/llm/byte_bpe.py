"""Byte-level BPE encoding and decoding with a SentencePiece model built from a rank file.

A rank file lists tokens as bytes, each with its merge rank.  SentencePiece works on characters, so every byte
is written as one character of its own; a token's score is its negative rank, which makes SentencePiece merge
in rank order, and its normalisation is switched off.  The text is first cut by the vocabulary's split pattern and
each match is encoded separately.  Token ids equal the ranks.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# How the vocabularies cut a text before merging; it is part of the tokenizer's definition.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same cuts for texts of ASCII characters only, for Python's own and faster matcher.
ASCII_SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"""

# Character that stands for each byte: none is a space or a control character.
BYTE_CHARACTERS = "".join(chr(0x100 + b) for b in range(256))

# Matches handled at a time, which bounds the memory for very long texts.
MATCHES_AT_ONCE = 200_000
# Matches remembered per task with their ids.
REMEMBERED = 200_000
# Rows handled at a time.
ROWS_AT_ONCE = 500


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file (base64 token and rank per line) in rank order."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("the ranks must run from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised SentencePiece BPE model whose piece ids are the positions in ``tokens``."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    model.trainer_spec.model_type = proto.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(tokens) + 1
    model.trainer_spec.unk_id = len(tokens)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=token.decode("latin-1").translate(_TO_CHARACTERS), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    return model.SerializeToString()


_TO_CHARACTERS = dict(enumerate(BYTE_CHARACTERS))


def text_encoder(tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> Callable[[str], Iterator[list[int]]]:
    """A function that yields the ids of a text, in lists of bounded length."""
    import regex
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
    split = regex.compile(pattern)
    split_ascii = re.compile(ASCII_SPLIT_PATTERN, re.ASCII) if pattern == SPLIT_PATTERN else split
    whole = {token: [i] for i, token in enumerate(tokens)}  # a match that is itself a token needs no merging
    known: dict[str, list[int]] = {}

    def learn(matches: set[str]) -> None:
        if len(known) > REMEMBERED:
            known.clear()
        merged = []
        for m in matches:
            raw = m.encode("utf-8")
            if raw in whole:
                known[m] = whole[raw]
            else:
                merged.append((m, raw.decode("latin-1").translate(_TO_CHARACTERS)))
        if merged:
            ids = pieces.encode([characters for _, characters in merged], out_type=int, num_threads=1)
            known.update(zip((m for m, _ in merged), ids, strict=True))

    def parts(text: str) -> Iterator[list[str]]:
        matcher = split_ascii if text.isascii() else split
        if len(text) <= MATCHES_AT_ONCE:
            yield matcher.findall(text)
            return
        found = (m.group() for m in matcher.finditer(text))
        while part := list(islice(found, MATCHES_AT_ONCE)):
            yield part

    def encode(text: str) -> Iterator[list[int]]:
        for matches in parts(text):
            missing = set(matches).difference(known)
            if missing:
                learn(missing)
                if not known.keys() >= set(matches):  # the memory was cleared meanwhile
                    learn(set(matches).difference(known))
            yield list(chain.from_iterable(map(known.__getitem__, matches)))

    return encode


def _slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return (batch.slice(i, ROWS_AT_ONCE) for batch in batches for i in range(0, len(batch), ROWS_AT_ONCE))


def encode(text: Column, tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of ``text`` (array of int).  A null or empty text has none."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import numpy as np

        encoder = text_encoder(tokens, pattern)
        for batch in _slices(batches):
            lengths, values = [0], []
            for text in batch:
                parts = [np.array(x, dtype=np.int32) for x in encoder(text.as_py() or "")]
                values += parts
                lengths.append(lengths[-1] + sum(map(len, parts)))
            flat = np.concatenate(values) if values else np.zeros(0, np.int32)
            yield pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(flat, pa.int32()))

    return ids(text)


def decode(ids: Column, tokens: list[bytes]) -> Column:
    """Bytes that ``ids`` stand for: the inverse of ``encode``.  Null ids give no bytes; an unknown id is an error."""

    @F.arrow_udf("binary")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _slices(batches):
            rows = (row.values.to_numpy().tolist() if row.is_valid else () for row in batch)
            yield pa.array([b"".join(map(tokens.__getitem__, row)) for row in rows], pa.binary())

    return text(ids)


def encode_checked(text: Column, tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of ``text`` and whether they decode to its very bytes (struct of ids and intact), from one pass over the text."""

    @F.arrow_udf("struct<ids: array<int>, intact: boolean>")
    def checked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import numpy as np

        encoder = text_encoder(tokens, pattern)
        for batch in _slices(batches):
            ids, intact = [], []
            for text in batch:
                text = text.as_py() or ""
                parts, raw = [], []
                for part in encoder(text):
                    parts.append(np.array(part, dtype=np.int32))
                    raw.append(b"".join(map(tokens.__getitem__, part)))
                ids.append(np.concatenate(parts) if parts else np.zeros(0, np.int32))
                intact.append(b"".join(raw) == text.encode("utf-8"))
            yield pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array(intact, pa.bool_())], ["ids", "intact"])

    return checked(text)
