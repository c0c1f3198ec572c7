"""Laws of the driver and vehicle groups: quality, connection, and no merger left that would improve them."""

from __future__ import annotations

from collections import Counter, defaultdict

from fleetlens.operators.communities import merged_communities
from fleetlens.plans.graph import driver_vehicle_communities, driver_vehicle_graph


def parts(edges, group):
    """Edges inside and between groups, and each group's edge ends."""
    inside, between, ends = Counter(), Counter(), Counter()
    for a, b, w in edges:
        x, y = sorted((group[a], group[b]))
        ends[x] += w
        ends[y] += w
        if x == y:
            inside[x] += w
        else:
            between[x, y] += w
    return inside, between, ends


def quality(edges, group):
    m = sum(w for *_, w in edges)
    inside, _, ends = parts(edges, group)
    return sum(inside[c] / m - (ends[c] / (2 * m)) ** 2 for c in ends)


def check(edges, group):
    m = sum(w for *_, w in edges)
    _, between, ends = parts(edges, group)
    assert all(w / m - ends[a] * ends[b] / (2 * m * m) <= 1e-9 for (a, b), w in between.items())
    near, members = defaultdict(set), defaultdict(set)
    for a, b, _ in edges:
        if group[a] == group[b]:
            near[a].add(b)
            near[b].add(a)
    for v, c in group.items():
        members[c].add(v)
    for name, all_of in members.items():
        assert name == min(all_of)
        seen, todo = {name}, [name]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        assert seen == all_of


def test_star_and_two_cliques(spark):
    edges = [(f"s{i}", "hub", 1) for i in range(60)] + [(f"{c}{i}", f"{c}{j}", 2) for c in "xy" for i in range(5) for j in range(i)] + [("x0", "y0", 1), ("hub", "x1", 1)]
    names = sorted({v for a, b, _ in edges for v in (a, b)} | {"alone"})
    got = merged_communities(spark.createDataFrame([(v, v) for v in names], "vertex string, community string"), spark.createDataFrame(edges, "src string, dst string, weight long"))
    group = {r.vertex: r.community for r in got.collect()}
    assert sorted(group) == names and group["alone"] == "alone"
    check(edges, group)
    assert quality(edges, group) > 0.4


def test_fleet(spark, sf0001):
    vertices, trips = driver_vehicle_graph(spark, sf0001, with_types=False)
    edges = [tuple(r) for r in trips.groupBy("src", "dst").count().collect()]
    rows = driver_vehicle_communities(spark, sf0001).collect()
    group = {r.vertex: r.community for r in rows}
    assert len(rows) == len(group) and set(group) == {r.id for r in vertices.select("id").collect()}
    check(edges, group)
    first = {v: v for v in group}
    for a, b, _ in sorted(edges, key=lambda e: (e[2], -int(e[0].split(":")[1]))):
        first[b] = a
    assert quality(edges, group) >= quality(edges, first) - 1e-12
