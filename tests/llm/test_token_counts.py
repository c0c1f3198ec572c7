"""Token counts against direct encoding, and what the cache saves."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from fleetlens.llm import token_counts

TEXTS = ["", None, "one text", "one text", "one  text", "<|endoftext|> in a text", "é中\n\n x" * 50, "long " * 30_000]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, content string")


def test_counts_equal_direct_encoding(spark, tmp_path, tokenizer_file):
    encoder = Tokenizer.from_file(tokenizer_file)
    got = token_counts.count_tokens(docs(spark, TEXTS), tokenizer_file, f"{tmp_path}/cache").collect()
    assert len(got) == len(TEXTS)
    for r in got:
        text = TEXTS[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(encoder.encode(text, add_special_tokens=False).ids))


def test_only_missing_texts_are_appended(spark, tmp_path, tokenizer_file):
    cache = f"{tmp_path}/cache"
    token_counts.count_tokens(docs(spark, TEXTS), tokenizer_file, cache)
    assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS})
    again = token_counts.count_tokens(docs(spark, [*TEXTS, "new"]), tokenizer_file, cache)
    assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS}) + 1
    assert again.count() == len(TEXTS) + 1


def test_empty_table(spark, tmp_path, tokenizer_file):
    assert token_counts.count_tokens(docs(spark, TEXTS).where("false"), tokenizer_file, f"{tmp_path}/cache").collect() == []


def test_recurring_words_are_encoded_once(tokenizer_file):
    encoder, encoded = Tokenizer.from_file(tokenizer_file), []

    def lengths(texts):
        encoded.extend(texts)
        return [len(encoder.encode(text, add_special_tokens=False).ids) for text in texts]

    texts = ["a cold  night,\n a\u00a0 cold\x1f day ", "<|endoftext|> a cold <|endoftext|> night", " a cold day", "cold", ""] * 3
    want = [len(encoder.encode(text, add_special_tokens=False).ids) for text in texts]
    counts = token_counts.remembering(lengths, ["<|endoftext|>"])
    assert counts(texts) == want and counts(texts) == want
    assert encoded.count(" cold") == 1
