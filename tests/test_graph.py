"""Graph operators against brute-force answers on small graphs with cycles, chains, hubs and parallel edges."""

from __future__ import annotations

import itertools
from collections import defaultdict, deque

from pyspark.sql import functions as F

from fleetlens.operators.graph import bfs_distances, connected_components, graph_degrees, meetings, shared_neighbors

EDGES = (
    [("a", "b"), ("b", "c"), ("c", "a"), ("a", "a"), ("a", "b")]  # triangle with a self-loop and a parallel edge
    + [(f"n{i:02d}", f"n{i + 1:02d}") for i in range(40)]  # a long chain
    + [("hub", f"s{i}") for i in range(12)]  # a hub
    + [("x", "y")]
)
VERTICES = sorted({v for e in EDGES for v in e} | {"lonely"})


def frames(spark):
    v = spark.createDataFrame([(x,) for x in VERTICES], "id string")
    e = spark.createDataFrame(EDGES, "src string, dst string")
    return v, e


def brute_components():
    parent = {v: v for v in VERTICES}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in EDGES:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in VERTICES:
        groups[find(v)].append(v)
    return {v: min(members) for members in groups.values() for v in members}


def test_components_match_union_find(spark):
    v, e = frames(spark)
    got = {r.vertex: r.component for r in connected_components(v, e).collect()}
    assert got == brute_components()


def test_bfs_matches_python(spark):
    v, e = frames(spark)
    adj = defaultdict(set)
    for a, b in EDGES:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    for source in ("n00", "hub", "a", "lonely"):
        dist, todo = {source: 0}, deque([source])
        while todo:
            x = todo.popleft()
            for y in adj[x]:
                if y not in dist:
                    dist[y] = dist[x] + 1
                    todo.append(y)
        got = {r.vertex: r.hops for r in bfs_distances(v, e, source).collect()}
        assert got == dist


def test_degrees_count_parallel_edges(spark):
    v, e = frames(spark)
    e = e.withColumn("hours", F.lit(1.5))
    rows = {r.vertex: (r.in_degree, r.out_degree, r.hours) for r in graph_degrees(v, e, "hours").collect()}
    assert rows["a"] == (2, 3, 7.5)
    assert rows["lonely"] == (0, 0, 0.0)
    assert rows["hub"] == (0, 12, 18.0)


def test_shared_neighbors_blocks_match_brute_force(spark):
    import random

    rnd = random.Random(7)
    pairs = {(s, rnd.choice([0, 0, 0, 1, 2, 3])) for s in range(60) for _ in range(3)}
    df = spark.createDataFrame(sorted(pairs), "src long, dst long")
    targets = defaultdict(set)
    for s, t in pairs:
        targets[t].add(s)
    expected = defaultdict(int)
    for members in targets.values():
        for a, b in itertools.combinations(sorted(members), 2):
            expected[(a, b)] += 1
    for block in (4, 1024):
        got = {(r.a, r.b): r.shared for r in shared_neighbors(df, min_shared=2, block_size=block).collect()}
        assert got == {k: n for k, n in expected.items() if n >= 2}


def test_build_graph_and_two_hop_pattern(spark):
    from fleetlens.operators.graph import EdgeSpec, Step, VertexSpec, build_graph, graph_match

    trips = spark.createDataFrame([(1, 10, 7, 2.0), (2, 11, 7, 1.0), (3, 10, 8, 4.0), (4, None, 8, 1.0)],
                                  "trip_id long, driver_id long, vehicle_id long, hours double")
    cars = spark.createDataFrame([(7, "Тягач"), (9, "Самосвал")], "vehicle_id long, vehicle_type string")
    vertices, edges = build_graph([VertexSpec(cars, "vehicle", "vehicle_id", ("vehicle_type",))],
                                  [EdgeSpec(trips, "driver", "driver_id", "vehicle", "vehicle_id", "drove", ("hours",))], edge_id="trip_id")
    assert sorted(r.id for r in vertices.collect()) == ["driver:10", "driver:11", "vehicle:7", "vehicle:8", "vehicle:9"]
    assert edges.count() == 3
    # driver -> vehicle <- another trip's driver: the same edge is never used twice
    paths = graph_match(vertices, edges, F.col("label") == "driver", [Step(direction="out"), Step(direction="in")], edge_id="trip_id")
    got = sorted((r.v0, r.v1, r.v2) for r in paths.collect())
    assert got == [("driver:10", "vehicle:7", "driver:11"), ("driver:11", "vehicle:7", "driver:10")]
    typed = graph_match(vertices, edges, None, [Step(vertex=F.col("vehicle_type") == "Тягач")], edge_id="trip_id")
    assert sorted(r.e1 for r in typed.collect()) == [1, 2]


def test_hub_shared_by_all_lists_no_pairs(spark):
    edges = [(s, 0) for s in range(200)] + [(s, 1 + s // 2) for s in range(200)]
    df = spark.createDataFrame(edges, "src long, dst long")
    assert meetings(df, min_shared=2).count() == 100
    assert {(r.a, r.b, r.shared) for r in shared_neighbors(df, min_shared=2).collect()} == {(s, s + 1, 2) for s in range(0, 200, 2)}
