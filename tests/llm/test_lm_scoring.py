"""Stupid-backoff scores against direct counting, on made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from fleetlens.llm import lm_scoring


@pytest.mark.parametrize("range_size", [1_000, 2_000_000])
def test_scores_equal_direct_counting(spark, monkeypatch, range_size):
    monkeypatch.setattr(lm_scoring, "RANGE_WORDS", range_size)  # many hash ranges, or one
    draw = random.Random(2)
    texts = [" ".join(draw.choices("abcdefghij", k=draw.randrange(0, 30))) for _ in range(60)] + [None, "", " \n", "A b", "once only", "a " * 50_000]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string")
    split = [(t or "").lower().split() for _, t, _ in rows]
    one = Counter(w for words in split for w in words)
    two = Counter(p for words in split for p in zip(words, words[1:], strict=False))

    def score(words):
        total = 0.0
        for i, w in enumerate(words):
            pair = (words[i - 1], w) if i else None
            alone = one[w] / sum(one.values())
            total += math.log(two[pair] / one[pair[0]] if pair and two[pair] >= 2 else alone * (0.4 if pair else 1))
        return total / len(words) if words else None

    got = lm_scoring.score_texts(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        words = split[r.doc_id]
        assert r.n_words == len(words)
        assert r.log_score == (pytest.approx(score(words)) if words else None)
    assert lm_scoring.score_texts(docs.where("false")).collect() == []
