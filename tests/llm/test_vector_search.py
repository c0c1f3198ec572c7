"""Top-k search against brute force."""

from __future__ import annotations

import numpy as np

from fleetlens.llm import vector_search


def brute(rows, asked, k):
    out = []
    for q, v in asked:
        if q is None or not v:
            continue
        scored = sorted((-int(np.dot(v, w)), i) for i, w in rows if i is not None and w and len(w) == len(v) and i != q)
        out += [(q, n, i, -s) for n, (s, i) in enumerate(scored[:k], 1)]
    return sorted(out)


def test_equals_brute_force_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 90)
    draw = np.random.default_rng(2)
    rows = [(i, draw.integers(-9, 9, 6).tolist()) for i in range(600)]
    rows += [(1000 + i, [3, 3, 3, 3, 3, 3]) for i in range(100)] + [(2000, [1, 2]), (2001, [5, 5]), (2002, None), (None, [1, 1]), (2003, [])]
    asked = [r for r in rows if r[0] is None or r[0] % 20 == 0]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    got = vector_search.top_k(spark.createDataFrame(asked, table.schema), table, 10)
    assert sorted(map(tuple, got.collect())) == brute(rows, asked, 10)


def test_empty_table(spark):
    table = spark.createDataFrame([], "id long, vector array<long>")
    assert vector_search.top_k(table, table).collect() == []
