"""Importance of linked vertices against the solved linear system."""

from __future__ import annotations

import random

import numpy as np

from fleetlens.operators.graph import link_importance
from fleetlens.plans.graph import stop_trips, street_importance


def solved(links):
    names = sorted({v for a, b, _ in links for v in (a, b)})
    at = {v: i for i, v in enumerate(names)}
    flow = np.zeros((len(names), len(names)))
    for a, b, w in links:
        flow[at[b], at[a]] += w
    leaving = flow.sum(axis=0)
    flow = np.where(leaving > 0, flow / np.where(leaving > 0, leaving, 1), 1 / len(names))
    ranks = np.linalg.solve(np.eye(len(names)) - 0.85 * flow, np.full(len(names), 0.15 / len(names)))
    return dict(zip(names, ranks, strict=True))


def test_sinks_cycles_and_repeated_links(spark):
    draw = random.Random(5)
    links = [(f"v{draw.randrange(20)}", f"v{draw.randrange(30)}", draw.randint(1, 4)) for _ in range(90)] + [("a", "b", 1), ("b", "a", 1), ("x", "sink", 2)]
    found = {r.vertex: r.importance for r in link_importance(spark.createDataFrame(links, "src string, dst string, weight long")).collect()}
    expected = solved(links)
    assert found.keys() == expected.keys()
    assert max(abs(found[v] - expected[v]) for v in found) < 1e-10
    assert link_importance(spark.createDataFrame([], "src string, dst string, weight long")).collect() == []


def test_streets(spark, sf0001):
    trips = [(tuple(r.src), tuple(r.dst), 1) for r in stop_trips(spark, sf0001).collect()]
    expected = solved(trips)
    found = street_importance(spark, sf0001).collect()
    assert {(r.city, r.street) for r in found} == expected.keys()
    for r in found:
        assert abs(r.importance - expected[r.city, r.street]) < 1e-9
        assert r.arrivals == sum(b == (r.city, r.street) for _, b, _ in trips)
