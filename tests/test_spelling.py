"""Suggested spellings against the edit distance to every word."""

from __future__ import annotations

import random

from fleetlens.operators.spelling import similar_words
from fleetlens.plans.search import suggest_query_words


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def closest(word, vocabulary, k=3):
    near = [(d, -n, w) for w, n in vocabulary.items() if w != word and abs(len(w) - len(word)) < 3 and (d := edits(word, w)) <= 2 and d < len(word) / 2]
    return [(w, d, -n) for d, n, w in sorted(near)[:k]]


def test_against_every_word(spark):
    draw = random.Random(8)
    vocabulary = {"".join(draw.choice("аёе𝄞") for _ in range(draw.randint(1, 9))): draw.randint(1, 5) for _ in range(700)}
    vocabulary["а" * 5000] = 1
    words = [*list(vocabulary)[:60], "а" * 5001, "ё", "zzzz"]
    found = similar_words(
        spark.createDataFrame([("x", w) for w in words] + [("empty", "аёе")], "group string, word string"),
        spark.createDataFrame([("x", w, n) for w, n in vocabulary.items()], "group string, word string, documents long"),
    ).collect()
    got = {(r.word, r["rank"]): (r.suggestion, r.distance, r.documents) for r in found if r.group == "x"}
    assert len(got) == len(found)
    assert got == {(w, i): hit for w in words for i, hit in enumerate(closest(w, vocabulary), 1)}


def test_suggestions_for_stored_requests(spark, sf0001):
    found = suggest_query_words(spark, sf0001)
    assert found.columns == ["query_id", "word", "rank", "word_documents", "suggestion", "distance", "documents"]
    rows = found.collect()
    assert rows and all(edits(r.word, r.suggestion) == r.distance and r.documents > 0 for r in rows)
