"""Byte-level BPE against the reference tokenizer library, and exact round trips."""

from __future__ import annotations

import os
import random
import re

import pytest
import regex
import tiktoken

from fleetlens.llm import byte_bpe


@pytest.fixture(scope="module")
def tokens():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def odd_texts():
    draw = random.Random(5)
    letters = "aeiou thnst'éèßñ中文字😀́‍▁ \x00\x1f\t\r\n 019.,!?-_/"
    texts = ["", " ", "   a", "a   ", "don't we'll I'M", "<|endoftext|>", "\n\n \n x", "ab" * 3000, "z" * 5000, "ĀāĂ", "▁x"]
    return texts + ["".join(draw.choice(letters) for _ in range(draw.randrange(1, 400))) for _ in range(300)]


def test_ids_equal_the_reference_library_and_decode_to_the_text(spark, tokens):
    reference = tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={}
    )
    df = spark.createDataFrame([(t,) for t in odd_texts()], "text string")
    df = df.withColumn("ids", byte_bpe.encode(df.text, tokens))
    for r in df.withColumn("raw", byte_bpe.decode(df.ids, tokens)).collect():
        assert r.ids == reference.encode_ordinary(r.text)
        assert bytes(r.raw) == r.text.encode()


def test_null_text_and_empty_table(spark, tokens):
    df = spark.createDataFrame([(None, None)], "text string, ids string")
    coded = df.select(byte_bpe.encode(df.text, tokens).alias("ids"))
    assert coded.select("ids", byte_bpe.decode(coded.ids, tokens).alias("raw")).collect() == [([], b"")]
    assert df.where("false").select(byte_bpe.encode(df.text, tokens)).collect() == []


def test_long_texts_are_handled_in_parts(tokens, monkeypatch):
    text = " ".join(odd_texts()[20:])
    whole = [i for part in byte_bpe.text_encoder(tokens)(text) for i in part]
    monkeypatch.setattr(byte_bpe, "MATCHES_AT_ONCE", 7)
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 20)
    parts = list(byte_bpe.text_encoder(tokens)(text))
    assert len(parts) > 100
    assert [i for part in parts for i in part] == whole


def test_checked_ids_equal_plain_ones(spark, tokens):
    df = spark.createDataFrame([(t,) for t in [*odd_texts(), None]], "text string")
    for r in df.select(byte_bpe.encode(df.text, tokens).alias("ids"), byte_bpe.encode_checked(df.text, tokens).alias("checked")).collect():
        assert r.checked.ids == r.ids and r.checked.intact


def test_ascii_texts_are_cut_like_all_others():
    draw = random.Random(5)
    for _ in range(20_000):
        text = "".join(chr(draw.randrange(128)) if draw.random() < 0.5 else draw.choice(" '\n\tstrevmld1._") for _ in range(10))
        assert re.findall(byte_bpe.ASCII_SPLIT_PATTERN, text, re.ASCII) == regex.findall(byte_bpe.SPLIT_PATTERN, text), repr(text)
