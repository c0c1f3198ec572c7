"""Weighted shortest chains against Dijkstra's algorithm."""

from __future__ import annotations

import heapq
import random
from collections import Counter, defaultdict

from fleetlens.operators.graph import cheapest_chains
from fleetlens.plans.documents import extract_waybill_fields
from fleetlens.plans.fleet import current_trip_frame
from fleetlens.plans.graph import fastest_chains_from_depot, stop_trips
from tests.helpers import optimized_plan


def dijkstra(legs, source):
    near = defaultdict(list)
    for a, b, cost in legs:
        near[a].append((b, cost))
    best, todo = {}, [(0.0, source)]
    while todo:
        cost, at = heapq.heappop(todo)
        if at not in best:
            best[at] = cost
            for b, leg in near[at]:
                heapq.heappush(todo, (cost + leg, b))
    return best


def test_cycles_chains_and_parallel_legs(spark):
    draw = random.Random(4)
    legs = [(f"v{draw.randrange(40)}", f"v{draw.randrange(40)}", draw.choice([0.0, 0.5, 1.0, 7.25])) for _ in range(120)]
    legs += [(f"c{i}", f"c{i + 1}", 1.0) for i in range(12)] + [("v0", "c0", 2.0), ("c12", "v0", 0.1), ("v0", "c12", 100.0), ("elsewhere", "v0", 1.0)]
    found = cheapest_chains(spark.createDataFrame(legs, "src string, dst string, cost double"), spark.createDataFrame([("v0",)], "vertex string"))
    expected = dijkstra(legs, "v0")
    assert {r.vertex: round(r.cost, 9) for r in found.collect()} == {v: round(c, 9) for v, c in expected.items()}
    assert expected["c12"] < 100


def test_street_chains_over_the_table(spark, sf0001):
    hours = {r.trip_id: r.duration for r in current_trip_frame(spark, sf0001, ["duration"]).collect()}
    times, starts = defaultdict(list), Counter()
    for r in extract_waybill_fields(spark, sf0001).collect():
        if None in (r.origin_city, r.origin_street, r.dest_city, r.dest_street, hours[r.trip_id]) or not 0.3 <= hours[r.trip_id] <= 14:
            continue
        a, b = (r.origin_city.lower(), r.origin_street.lower()), (r.dest_city.lower(), r.dest_street.lower())
        if a != b:
            times[a, b].append(hours[r.trip_id])
            starts[a] += 1
    legs = {pair: sum(t) / len(t) for pair, t in times.items()}
    depot = min(starts, key=lambda s: (-starts[s], s))
    expected = {v: (round(c, 6), round(legs[depot, v], 6) if (depot, v) in legs else None) for v, c in dijkstra([(*p, c) for p, c in legs.items()], depot).items() if v != depot}
    found = fastest_chains_from_depot(spark, sf0001)
    assert found.columns == ["city", "street", "hours", "direct_hours"]
    assert {(r.city, r.street): (round(r.hours, 6), None if r.direct_hours is None else round(r.direct_hours, 6)) for r in found.collect()} == expected
    assert len(expected) > 10


def test_a_waybills_route_is_searched_for_once(spark, sf0001):
    legs = stop_trips(spark, sf0001).groupBy("src", "dst").count()
    assert optimized_plan(legs).count("regexp_extract_all(") == 1
    assert "regexp_extract(" not in optimized_plan(legs) and "RLIKE" not in optimized_plan(legs)
