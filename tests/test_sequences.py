"""Successive rows of a key against a plain sort, and the empty runs between cities."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from fleetlens.operators.sequences import with_successor


def test_successors_within_and_across_days(spark):
    draw = random.Random(3)
    rows = [(i, draw.choice([1, 1, 1, 2, 3, None]), draw.choice([None, *(dt.date(2025, 7, d) for d in (1, 2, 9))]), draw.choice(["a", "b", None])) for i in range(80)]
    rows.append((80, 4, dt.date(2025, 7, 1), "alone"))
    found = with_successor(spark.createDataFrame(rows, "id long, car long, day date, place string"), "car", "day", "id", ["id", "place"])
    cars = defaultdict(list)
    for r in sorted((r for r in rows if r[1] and r[2]), key=lambda r: (r[2], r[0])):
        cars[r[1]].append(r)
    expected = {a[0]: (b[2], b[0], b[3]) for trips in cars.values() for a, b in zip(trips, trips[1:], strict=False)}
    got = found.collect()
    assert len(got) == len(expected)
    assert {r.id: tuple(r.successor) for r in got} == expected
