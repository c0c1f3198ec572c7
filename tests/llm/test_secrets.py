"""Secrets in texts.  All keys and passwords here are made up for the test."""

from __future__ import annotations

import itertools
import random

import numpy as np

from fleetlens.llm import secrets

SCHEMA = "doc_id long, text string, spans string, tokens int"


def key(draw, n=40, letters="0123456789abcdef"):
    return "".join(draw.choice(letters) for _ in range(n))


def test_patterns_and_added_spans(spark):
    draw = random.Random(1)
    plain = "the year 2024-01-02 and the address street12345 are plain; so is version10.2.3 here"
    rows = [(i, f"some words before token = \"{key(draw, 36, 'abcdefXYZ0123456789')}\" and after. {plain}", "x", 1) for i in range(150)]
    odd = {
        900: None,
        901: "",
        902: "é TOKEN: abcde password='abcdef' AKIA" + "A1" * 8 + " AKIASHORT",
        903: "secret: token: abcdefgh",
        904: f"some words before access = \"{key(draw, 36, 'abcdefXYZ0123456789')}\" and after",
        905: "word " * 100_000 + key(draw),
        906: plain,
    }
    docs = spark.createDataFrame(rows + [(i, t, None, None) for i, t in odd.items()], SCHEMA)
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(docs).collect()}
    assert len(got) == len(rows) + len(odd)
    assert got[900] == got[901] == got[903] == got[906] == []
    password, access = odd[902].index("password"), odd[902].index("AKIA")
    assert got[902] == [(0, password, password + len("password='abcdef")), (1, access, access + 20)]
    start = odd[904].index('"') + 1
    assert got[904] == [(3, start, start + 36)]
    assert got[905] == [(2, 500_000, 500_040)]
    for i, *_ in rows:  # a key may also hold a long hexadecimal run
        assert [kind for kind, *_ in got[i] if kind != 2] == [0]
    assert secrets.find_secrets(docs.where("false")).collect() == []


def test_viterbi_finds_the_best_tags():
    draw = np.random.default_rng(3)
    field = secrets.Field()
    field.weights, field.moves = draw.normal(size=field.weights.shape), draw.normal(size=(3, 3))
    for n in (1, 2, 5):
        chain = [draw.integers(0, secrets.FEATURES, 4).tolist() for _ in range(n)]
        scores, moves = field.emissions(chain), field.moves + field.barred
        best = max(itertools.product(range(3), repeat=n), key=lambda t: sum(scores[i, x] for i, x in enumerate(t)) + sum(moves[p] for p in itertools.pairwise(t)))
        assert tuple(field.decode(chain)) == best


def test_secrets_without_digits_and_short_ones(spark):
    draw = random.Random(2)
    texts = [f"we met on 2024-01-02 and then the note said password = \"{key(draw, draw.choice((6, 7, 16, 30)), 'abcdefXYZ0123456789')}\" for us" for _ in range(60)]
    odd = ['so he wrote pwd = "CorrectHorseBattery" for us', 'so he wrote pwd = "x7Kq" for us', "so he wrote nothing on 2024-01-02 for us"]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(odd + texts)], SCHEMA)
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(docs).where("doc_id < 3").collect()}
    assert got == {0: [(3, 19, 38)], 1: [(3, 19, 23)], 2: []}


def test_tokens_ruled_out_are_outside_in_the_best_tags():
    draw = np.random.default_rng(4)
    field = secrets.Field()
    for _ in range(50):
        field.moves = draw.normal(size=(3, 3))
        scores = draw.normal(size=(60, 3)) * 2 + [0, 0, 4]
        scores[[0, -1]] = -1e6, -1e6, 0
        assert field.secret_tokens(scores) == [(i, tag) for i, tag in enumerate(field.best(scores)) if tag != secrets.OUTSIDE]


def test_rare_and_late_matches_are_learnt_from(spark, monkeypatch):
    monkeypatch.setattr(secrets, "MAX_TRAINING", 20)
    draw = random.Random(5)
    dates = "on 2024-01-02 " * 250
    plain = [f"{dates}number {i} said nothing to us" for i in range(600)]
    rare = [f"{dates}the note said password = \"{key(draw, 30, 'abcdefXYZ0123456789')}\" for us" for _ in range(12)]
    odd = f"so the note said access = \"{key(draw, 30, 'abcdefXYZ0123456789')}\" for us"
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate([odd, *plain, *rare])], SCHEMA)
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(docs).where("doc_id < 601").collect()}
    assert got.pop(0) == [(3, 27, 57)]
    assert not any(got.values())
