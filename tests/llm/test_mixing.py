"""Targets against step-by-step sharing, and the promises of the mix."""

from __future__ import annotations

import random

import pytest

from fleetlens.llm import mixing

SCHEMA = "doc_id long, text string, source string, target string"


def shared_out(sizes, weights, share, limit):
    """Share by weight, stop sources at their limit and share the excess again."""
    weight = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), weights * len(sizes)))
    left, free, target = share * sum(sizes.values()), set(sizes), {}
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if unit * weight[s] > limit * sizes[s]}
        for s in full or free:
            target[s] = limit * sizes[s] if full else unit * weight[s]
            left -= target[s] if full else 0
        free = free - full if full else set()
    return target


def rows():
    draw = random.Random(3)
    out = [(i, "w " * draw.randrange(0, 60), draw.choice(["a", "a", "a", "b", "é", "zz", None]), None) for i in range(3000)]
    return out + [(5000, None, "b", "x"), (5001, "", "only empty", "x"), (None, "no id", "b", None), (7, "w w", "a", None), (7, "w w", "a", None)]


@pytest.mark.parametrize("group_rows", [2000, 7])
def test_mix(spark, monkeypatch, group_rows):
    monkeypatch.setattr(mixing, "GROUP_ROWS", group_rows)
    docs = spark.createDataFrame(rows(), SCHEMA)
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows())
    assert sorted(map(str, mixing.mix_sources(docs.repartition(3)).collect())) == sorted(map(str, got))
    sizes = {}
    for _, text, source, _ in rows():
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    want = shared_out(sizes, [5, 2, 1], 1.5, 2.0)
    assert {round(r.target, 6) for r in got} == {round(t, 6) for t in want.values()}
    taken = {}
    for r in got:
        assert 0 <= r.copies <= 2
        taken[r.target, r.source_size] = taken.get((r.target, r.source_size), 0) + r.size * r.copies
    assert all(abs(words - target) <= 60 for (target, _), words in taken.items())


def test_take_mix_repeats_whole_rows(spark):
    docs = spark.createDataFrame([r for r in rows() if r[0] != 7], SCHEMA)
    copies = {r.doc_id: r.copies for r in mixing.mix_sources(docs).collect()}
    taken = mixing.take_mix(docs)
    assert taken.schema == docs.schema
    assert {r.doc_id: r["count"] for r in taken.groupBy("doc_id").count().collect()} == {i: n for i, n in copies.items() if n}


def test_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
