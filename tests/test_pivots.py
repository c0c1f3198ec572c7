"""Exact Euclidean neighbours against comparing everything."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from fleetlens.operators import pivots


def _expected(queries, candidates, k):
    out = []
    for q, a in queries:
        near = sorted((round(float(np.sqrt(((np.array(a) - np.array(b)) ** 2).sum())), 6), c) for c, b in candidates)[:k]
        out += [(q, i, c, d) for i, (d, c) in enumerate(near, 1)]
    return out


def _groups(n, seed):
    """Points around a few centres of uneven size, with exact copies."""
    draw = np.random.default_rng(seed)
    centres = np.random.default_rng(0).normal(size=(8, 6)) * 5
    points = centres[np.minimum(draw.geometric(0.35, n) - 1, 7)] + draw.normal(size=(n, 6)) * 0.3
    points[n // 2 : n // 2 + 9] = points[0]
    return [(int(i), p.tolist()) for i, p in enumerate(points)]


def test_equals_brute_force_and_skips_most_cells(spark, monkeypatch):
    queries, candidates = _groups(150, 1), _groups(900, 2)
    visited = []
    search = pivots.cells_to_search
    monkeypatch.setattr(pivots, "cells_to_search", lambda *a: visited.append(search(*a)) or visited[0])
    q, c = spark.createDataFrame(queries, "qid long, qvec array<double>"), spark.createDataFrame(candidates, "cid long, cvec array<double>")
    found = pivots.euclidean_neighbours(q, c, 10, n_pivots=40)
    assert sorted(map(tuple, found.collect())) == sorted(_expected(queries, candidates, 10))
    assert visited[0].count() < 0.4 * 150 * 40


def test_a_large_batch_of_queries_is_copied_in_parts():
    class Queries:
        def select(self, *_):
            return self

        def mapInPandas(self, function, schema):
            return function

    rows = np.random.default_rng(5).normal(size=(3000, 4))
    batch = pd.DataFrame({"qid": np.arange(3000), "qvec": list(rows)})
    visits = pivots.cells_to_search(Queries(), rows[:20], [np.ones(3)] * 20, np.full(20, 99.0), 3)
    sizes = [len(part) for part in visits(iter([batch, batch[:0]]))]
    assert sum(sizes) == 3000 * 20 and max(sizes) <= pivots.QUERIES_AT_A_TIME * 20
