"""Searches by meaning: the model is kept, rare words count, and words used alike are close."""

from __future__ import annotations

import random
from fleetlens import session
from fleetlens.operators.meaning import embed_texts, learn_word_vectors


def test_words_used_alike_are_close(spark):
    draw = random.Random(2)
    texts = [(i, f"the {draw.choice(['cat', 'kitten'])} drinks {draw.choice(['milk', 'water'])} at home") for i in range(150)]
    texts += [(200 + i, f"a {draw.choice(['lorry', 'truck'])} carries {draw.choice(['stone', 'sand'])} by road") for i in range(150)]
    texts += [(500, "a dumper carries sand by road"), (501, ""), (502, None)]
    docs = spark.createDataFrame(texts, "id long, text string")
    model = learn_word_vectors(docs, "text", dim=8).collect()
    assert {r.word for r in model} >= {"dumper", "cat", "sand"} and {len(r.vector) for r in model} == {8}
    unit = {r.id: r.vector for r in embed_texts(spark.createDataFrame([(w, w) for w in ("dumper", "truck", "cat", "kitten")], "id string, text string"), "id", "text", spark.createDataFrame(model), 8).collect()}
    alike = lambda a, b: sum(x * y for x, y in zip(unit[a], unit[b]))
    assert alike("dumper", "truck") > alike("dumper", "cat") + 0.3 and alike("cat", "kitten") > alike("truck", "kitten") + 0.3


def test_one_word_corpus_and_none(spark):
    docs = spark.createDataFrame([("lone",), (None,)], "text string")
    assert [r.word for r in learn_word_vectors(docs, "text", dim=4).collect()] == ["lone"]
    assert learn_word_vectors(docs.where("false"), "text", dim=4).collect() == []


def test_embedding_parts_grow_in_number_with_the_words(spark, monkeypatch):
    monkeypatch.setattr(session, "PART_WORDS", 50)
    docs = spark.createDataFrame([(i, "oil brake tyre oil oil") for i in range(400)], "id long, text string")
    model = spark.createDataFrame([("oil", [1.0, 0.0])], "word string, vector array<double>")
    assert embed_texts(docs, "id", "text", model, 2).rdd.getNumPartitions() == 40
