"""Property check: connected components and distances on random graphs against union-find and BFS."""

from __future__ import annotations

from collections import defaultdict, deque

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetlens.operators.graph import bfs_distances, connected_components

graphs = st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), min_size=0, max_size=60)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(graphs)
def test_random_graphs(spark, pairs):
    names = [f"v{i:02d}" for i in range(41)]
    edges = [(names[a], names[b]) for a, b in pairs]
    v = spark.createDataFrame([(n,) for n in names], "id string")
    e = spark.createDataFrame(edges, "src string, dst string") if edges else spark.createDataFrame([], "src string, dst string")
    adj = defaultdict(set)
    for a, b in edges:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    comp = {}
    for n in names:
        if n in comp:
            continue
        members, todo = {n}, deque([n])
        while todo:
            x = todo.popleft()
            for y in adj[x]:
                if y not in members:
                    members.add(y)
                    todo.append(y)
        for m in members:
            comp[m] = min(members)
    assert {r.vertex: r.component for r in connected_components(v, e).collect()} == comp
    dist, todo = {"v00": 0}, deque(["v00"])
    while todo:
        x = todo.popleft()
        for y in adj[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                todo.append(y)
    assert {r.vertex: r.hops for r in bfs_distances(v, e, "v00").collect()} == dist
