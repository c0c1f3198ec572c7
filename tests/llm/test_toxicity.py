"""Toxicity scores on made-up texts, and the block-wise neighbour search against brute force."""

from __future__ import annotations

import numpy as np

from fleetlens.llm import toxicity

SCHEMA = "doc_id long, text string, score string, toxic string"


def rows():
    calm = [f"the river runs past house {'abcdefghij'[i % 10] * 4} in spring" for i in range(200)]
    rude = [f"the river person {'abcdefghij'[i % 10] * 4} is a blockhead{'s' * (i % 2)} and a nitwit" for i in range(60)]
    texts = [*calm, *rude, None, "", "blockheads! " * 50_000, "BLOCKHEAD nitwit"]
    return [(i, t, "x", None) for i, t in enumerate(texts)] + [(0, calm[0], "x", None)]


def test_rude_texts_score_high(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    labels = spark.createDataFrame(
        [(i, int(200 <= i < 260)) for i in range(262) if i % 4] + [(None, 1), (7, None), (1, 0), (99_999, 1)], "id long, toxic int"
    )
    got = toxicity.score_texts(docs, labels).collect()
    assert len(got) == len(rows())
    for r in got:
        assert 0 <= r.score <= 1
        assert (r.score >= 0.3) == (200 <= r.doc_id < 260 or r.doc_id >= 262), r
        assert (r.score < 0.3) or all(e.toxic for e in r.evidence)


def test_examples_do_not_judge_themselves(spark):
    docs = spark.createDataFrame([(str(i), t) for i, t, *_ in rows()[:-1]], "name string, text string")
    labels = [(str(i), int(200 <= i < 260)) for i in range(260)] + [("201", 0), ("3", 1)]  # 201 has two labels, 3 a wrong one
    got = {r.name: r for r in toxicity.score_texts(docs, spark.createDataFrame(labels, "id string, toxic int"), "name").collect()}
    assert all(r.name not in {e.id for e in r.evidence} for r in got.values())
    assert got["3"].score < 0.3 <= got["201"].score
    assert any(e.id == "201" and e.toxic for r in got.values() for e in r.evidence)


def test_curve_gives_the_share_of_toxic_examples():
    x = np.repeat([-2.0, 0.0, 1.0], 4000)
    true = 1 / (1 + np.exp(-(2 * x - 1)))
    slope, offset = toxicity.logistic_curve(x, (np.random.default_rng(2).random(len(x)) < true).astype(float))
    assert abs(slope - 2) < 0.2 and abs(offset + 1) < 0.2
    assert toxicity.logistic_curve(np.zeros(0), np.zeros(0)) == (1.0, 0.0)


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    none = spark.createDataFrame([], "id long, toxic int")
    assert {r.score for r in toxicity.score_texts(docs, none).collect()} == {0.0}
    assert toxicity.score_texts(docs.where("false"), none).collect() == []


def test_neighbours_equal_brute_force():
    draw = np.random.default_rng(4)
    vectors = []
    for _ in range(700):
        terms = sorted(draw.choice(30, draw.integers(0, 6), replace=False).tolist())
        vectors.append((terms, draw.integers(1, 4, len(terms)).tolist()))
    index = toxicity.ExampleIndex(list(range(700)), [0] * 700, vectors, draw.random(30) + 0.5)
    dense = np.zeros((700, 30))
    for row, (terms, counts) in enumerate(vectors):
        dense[row, terms] = index.weights(terms, counts)
    for row in range(0, 700, 13):
        if vectors[row][0]:
            cosines = np.sort(dense @ dense[row])[::-1][:15]
            found = index.nearest(*vectors[row], 15)
            assert np.allclose(found[1], cosines[cosines > 0])
            others = np.sort(np.delete(dense @ dense[row], row))[::-1][:15]
            assert np.allclose(index.nearest(*vectors[row], 15, own=row)[1], others[others > 0])
            assert np.allclose(dense[found[0]] @ dense[row], found[1])
