"""Property-graph analysis on edge and vertex DataFrames.

Vertices are ``(id STRING, label, ...)`` and edges ``(src STRING, dst STRING, ...)``.  Iterative
algorithms loop on the Spark driver, reading back one small value per round, and cut their lineage
with tables in the cluster's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import broadcast_if_small, ensure_checkpoint_dir, scratch_path
from fleetlens.sources.tables import write_table

# Largest number of members of one neighbour list handled by a single join key in meetings.
SHARED_BLOCK_SIZE = 1024
# Largest frontier broadcast to every executor in a breadth-first round.
FRONTIER_BROADCAST_ROWS = 1_000_000


def vertex_id(label: str, key: Column | str) -> Column:
    """'<label>:<key>' with the key in decimal."""
    k = F.col(key) if isinstance(key, str) else key
    return F.concat(F.lit(f"{label}:"), k.cast("string"))


@dataclass(frozen=True)
class VertexSpec:
    """Vertices taken from a keyed table: id '<label>:<key>' plus property columns."""

    table: DataFrame
    label: str
    key: str
    properties: tuple[str, ...] = ()


@dataclass(frozen=True)
class EdgeSpec:
    """Edges taken from a table: one per row whose both keys are non-null, with property columns."""

    table: DataFrame
    src_label: str
    src_key: str
    dst_label: str
    dst_key: str
    rel: str
    properties: tuple[str, ...] = ()


@dataclass(frozen=True)
class Step:
    """One hop of a pattern: follow an edge (optionally filtered) to a vertex (optionally filtered).

    ``direction`` is 'out' (src → dst), 'in' (dst → src) or 'any'.
    """

    edge: Column | None = None
    vertex: Column | None = None
    direction: str = "out"


def build_graph(vertex_specs: Sequence[VertexSpec], edge_specs: Sequence[EdgeSpec],
                edge_id: str | None = None) -> tuple[DataFrame, DataFrame]:
    """A property graph from keyed tables: vertices (id, label, properties...) and edges
    (src, dst, rel, properties...).  Edge endpoints missing from the vertex tables are added as
    bare vertices, so every edge has both ends.
    """
    vparts = [
        spec.table.select(vertex_id(spec.label, spec.key).alias("id"), F.lit(spec.label).alias("label"), *spec.properties)
        for spec in vertex_specs
    ]
    eparts = []
    for spec in edge_specs:
        rows = spec.table.where(F.col(spec.src_key).isNotNull() & F.col(spec.dst_key).isNotNull())
        extra = [edge_id] if edge_id and edge_id in rows.columns else []
        eparts.append(rows.select(
            *extra, vertex_id(spec.src_label, spec.src_key).alias("src"), vertex_id(spec.dst_label, spec.dst_key).alias("dst"),
            F.lit(spec.rel).alias("rel"), *spec.properties,
        ))
    edges = eparts[0]
    for e in eparts[1:]:
        edges = edges.unionByName(e, allowMissingColumns=True)
    ends = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
    label = F.regexp_extract("id", "^([^:]+):", 1).alias("label")
    vertices = vparts[0] if vparts else None
    for v in vparts[1:]:
        vertices = vertices.unionByName(v, allowMissingColumns=True)
    known = vertices.select("id") if vertices is not None else None
    bare = ends.distinct() if known is None else ends.distinct().join(known, "id", "left_anti")
    bare = bare.select("id", label)
    vertices = bare if vertices is None else vertices.unionByName(bare, allowMissingColumns=True)
    return vertices.dropDuplicates(["id"]), edges


def graph_match(vertices: DataFrame, edges: DataFrame, start: Column | None, steps: Sequence[Step],
                edge_id: str = "eid", keep: Sequence[str] = ()) -> DataFrame:
    """Paths that fit a fixed-length pattern: columns v0, e1, v1, ..., eN, vN (plus kept edge columns).

    Each step is an equi-join of the path's last vertex to the (filtered) edges and a semi-join
    of the reached vertex to the (filtered) vertices.  A path uses an edge at most once.
    """
    paths = vertices.where(start if start is not None else F.lit(True)).select(F.col("id").alias("v0"))
    for i, step in enumerate(steps, start=1):
        e = edges.where(step.edge if step.edge is not None else F.lit(True))
        cols = [F.col(edge_id).alias(f"e{i}"), *[F.col(c).alias(f"{c}{i}") for c in keep]]
        oriented = []
        if step.direction in ("out", "any"):
            oriented.append(e.select(F.col("src").alias("_from"), F.col("dst").alias(f"v{i}"), *cols))
        if step.direction in ("in", "any"):
            oriented.append(e.select(F.col("dst").alias("_from"), F.col("src").alias(f"v{i}"), *cols))
        hop = oriented[0] if len(oriented) == 1 else oriented[0].unionByName(oriented[1])
        paths = paths.join(hop, paths[f"v{i - 1}"] == hop["_from"]).drop("_from")
        for j in range(1, i):
            paths = paths.where(F.col(f"e{j}") != F.col(f"e{i}"))
        if step.vertex is not None:
            paths = paths.join(vertices.where(step.vertex).select(F.col("id").alias(f"v{i}")), f"v{i}", "left_semi")
    return paths


def undirected_pairs(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct unordered pairs (a < b) of the edges: direction ignored, parallel edges and self-loops dropped."""
    a, b = F.least(F.col(src), F.col(dst)), F.greatest(F.col(src), F.col(dst))
    return edges.select(a.alias("a"), b.alias("b")).where(F.col("a") != F.col("b")).distinct()


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        pairs.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def graph_degrees(vertices: DataFrame, edges: DataFrame, weight: str | None = None, vertex_as: str = "vertex") -> DataFrame:
    """In-degree, out-degree (parallel edges counted) and the summed weight of touching edges per vertex."""
    w = F.col(weight) if weight else F.lit(None).cast("double")
    ends = edges.select(F.col("dst").alias(vertex_as), F.lit(1).alias("_in"), F.lit(0).alias("_out"), w.alias("_w")).unionByName(
        edges.select(F.col("src").alias(vertex_as), F.lit(0).alias("_in"), F.lit(1).alias("_out"), w.alias("_w"))
    )
    per_vertex = ends.groupBy(vertex_as).agg(
        F.sum("_in").alias("in_degree"), F.sum("_out").alias("out_degree"), F.sum(F.col("_w").cast("decimal(38,9)")).alias("_h")
    )
    out = vertices.select(F.col("id").alias(vertex_as)).join(per_vertex, vertex_as, "left")
    return out.select(
        vertex_as,
        F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
        F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
        F.coalesce(F.col("_h").cast("double"), F.lit(0.0)).alias("hours"),
    )


def meetings(edges: DataFrame, min_shared: int = 1, block_size: int = SHARED_BLOCK_SIZE, src: str = "src", dst: str = "dst") -> DataFrame:
    """Meetings of two sources at a common target: (a, b, apart), with a < b, one row per target but for those that ``apart`` counts.

    The ``min_shared - 1`` most visited targets of every source are set apart.  Two sources with ``min_shared`` common targets
    have one that neither sets apart, so those that only meet where both set the target apart are never listed: this spares the
    pairs of a hub that nearly all sources share.  ``apart`` is the number of common targets that both set apart.

    Each target's sources are split into blocks of about ``block_size``; a join key is a target with one pair of blocks, so
    the pairs of a much visited target are spread over many tasks instead of being enumerated by one.
    """
    spark = edges.sparkSession
    e = write_table(edges.select(F.col(src).alias("s"), F.col(dst).alias("t")).distinct(), scratch_path(spark, "visits"))
    visited = e.join(e.groupBy("t").agg(F.count(F.lit(1)).alias("_n")), "t")
    most_first = Window.partitionBy("s").orderBy(F.col("_n").desc(), "t")
    e = visited.select("s", "t", (F.row_number().over(most_first) < min_shared).alias("_far"))
    e = e.withColumn("_apart", F.collect_list(F.when(F.col("_far"), F.col("t"))).over(Window.partitionBy("s")))
    e = write_table(e, scratch_path(spark, "ranked_visits"))
    # Blocks of sources that set the target apart have negative numbers.
    blocks = e.groupBy("t").agg(*[
        F.ceil(F.count(F.when(far, True)) / F.lit(block_size)).cast("int").alias(name) for far, name in ((~F.col("_far"), "_near"), (F.col("_far"), "_hub"))
    ])
    own = F.when(F.col("_far"), -1 - F.pmod(F.xxhash64("s"), F.greatest("_hub", F.lit(1)))).otherwise(F.pmod(F.xxhash64("s"), F.col("_near"))).cast("int")
    others = F.explode(F.sequence(F.when(F.col("_far"), 0).otherwise(-F.col("_hub")), F.col("_near") - 1))
    e = e.join(blocks.where("_near > 0"), "t")
    left = e.select("t", F.col("s").alias("a"), F.col("_apart").alias("_apart_a"), own.alias("_ba"), others.alias("_bb"))
    right = e.select("t", F.col("s").alias("b"), F.col("_apart").alias("_apart_b"), own.alias("_bb"), others.alias("_ba"))
    both = left.join(right, ["t", "_ba", "_bb"]).where(F.col("a") < F.col("b"))
    return both.select("a", "b", F.size(F.array_intersect("_apart_a", "_apart_b")).alias("apart"))


def shared_neighbors(edges: DataFrame, min_shared: int = 1, block_size: int = SHARED_BLOCK_SIZE,
                     src: str = "src", dst: str = "dst") -> DataFrame:
    """Pairs of sources (a < b) with at least ``min_shared`` common targets: (a, b, shared)."""
    counts = meetings(edges, min_shared, block_size, src, dst).groupBy("a", "b").agg((F.count(F.lit(1)) + F.max("apart")).alias("shared"))
    return counts.where(F.col("shared") >= min_shared)


def bfs_distances(vertices: DataFrame, edges: DataFrame, source: str, max_hops: int | None = None) -> DataFrame:
    """Fewest hops from ``source`` to every reachable vertex, direction ignored: (vertex, hops).

    Each round joins the frontier (broadcast when its size is proven small) to the adjacency and
    removes visited vertices with an anti-join.  Every level is checkpointed once; the visited
    set is the union of the checkpointed levels, so no round rewrites earlier ones.
    """
    ensure_checkpoint_dir(vertices.sparkSession)
    adj = _both_ways(undirected_pairs(edges)).cache()
    start = vertices.where(F.col("id") == F.lit(source)).select(F.col("id").alias("vertex"), F.lit(0).alias("hops"))
    levels = [start.checkpoint()]
    hop = 0
    while max_hops is None or hop < max_hops:
        hop += 1
        frontier = levels[-1]
        visited = levels[0]
        for level in levels[1:]:
            visited = visited.unionByName(level)
        step = broadcast_if_small(frontier.select(F.col("vertex").alias("u")), FRONTIER_BROADCAST_ROWS)
        reached = step.join(adj, "u").select(F.col("v").alias("vertex")).distinct()
        fresh = reached.join(visited.select("vertex"), "vertex", "left_anti").select("vertex", F.lit(hop).alias("hops")).checkpoint()
        if fresh.isEmpty():
            break
        levels.append(fresh)
    adj.unpersist()
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out.select("vertex", F.col("hops").cast("int"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Component of every vertex, named by its smallest id: (vertex, component).

    Every vertex starts with its own id as its label.  In each round, a vertex and the vertex that its label names
    take the smallest label among its neighbours, and every vertex then takes its label's label.  That ends after
    about log n rounds, when no label changes.  Each round's labels are written to the shared folder: this cuts the lineage, and as
    the rows are then shuffled anew for every join, adaptive execution can split those of a hot vertex.
    """
    spark = vertices.sparkSession
    both = write_table(_both_ways(undirected_pairs(edges)), scratch_path(spark, "edges"))
    labels = both.select(F.col("u").alias("vertex"), F.col("u").alias("label")).distinct()
    while True:
        labels = write_table(labels, scratch_path(spark, "labels"))
        near = both.join(labels, F.col("u") == F.col("vertex")).groupBy(F.col("v").alias("near")).agg(F.min("label").alias("low"))
        step = labels.join(near, F.col("vertex") == F.col("near")).select("vertex", "label", F.least("label", "low").alias("low"))
        own = step.select("vertex", "low", F.col("label").alias("was"))
        named = step.where("low < label").select(F.col("label").alias("vertex"), "low", F.lit(None).cast(step.schema["label"].dataType).alias("was"))
        hooked = own.unionByName(named).groupBy("vertex").agg(F.min("low").alias("label"), F.min("was").alias("was"))
        hooked = write_table(hooked, scratch_path(spark, "hooked"))
        if hooked.where("label < was").isEmpty():
            break
        root = hooked.select(F.col("vertex").alias("root"), F.col("label").alias("top"))
        labels = hooked.join(root, F.col("label") == F.col("root")).select("vertex", F.col("top").alias("label"))
    found = labels.withColumnRenamed("label", "component")
    out = vertices.select(F.col("id").alias("vertex")).distinct().join(found, "vertex", "left")
    return out.select("vertex", F.coalesce("component", "vertex").alias("component"))


def cheapest_chains(legs: DataFrame, source: DataFrame) -> DataFrame:
    """Smallest summed cost of a chain of legs from the source to every vertex that one reaches: (vertex, cost).

    ``legs`` has (src, dst, cost), followed in this direction, with costs of at least 0; ``source`` is one row of (vertex).  Each round
    follows only the legs of vertices whose cost fell in the round before, and it ends when none falls, however long the chains
    are and whatever cycles they hold.  Costs are written to the shared folder after each round.
    """
    spark = legs.sparkSession
    legs = write_table(legs.groupBy("src", "dst").agg(F.min("cost").alias("leg")), scratch_path(spark, "legs"))
    costs = fallen = write_table(source.select("vertex", F.lit(0.0).alias("cost")), scratch_path(spark, "chain-costs"))
    while not fallen.isEmpty():
        followed = broadcast_if_small(fallen.select(F.col("vertex").alias("src"), "cost"), FRONTIER_BROADCAST_ROWS).join(legs, "src")
        offers = followed.groupBy(F.col("dst").alias("vertex")).agg(F.min(F.col("cost") + F.col("leg")).alias("cost"))
        both = costs.select("vertex", "cost", F.col("cost").alias("was")).unionByName(offers.select("vertex", "cost", F.lit(None).cast("double").alias("was")))
        lowest = both.groupBy("vertex").agg(F.min("cost").alias("cost"), F.min("was").alias("was"))
        costs = write_table(lowest, scratch_path(spark, "chain-costs"))
        fallen = costs.where("was IS NULL OR cost < was").select("vertex", "cost")
        costs = costs.select("vertex", "cost")
    return costs


def link_importance(links: DataFrame, damping: float = 0.85, tolerance: float = 1e-12) -> DataFrame:
    """PageRank of every vertex of ``links`` (src, dst, weight): (vertex, importance), adding up to 1.

    A vertex passes on ``damping`` of its importance along its links, by weight; the rest, and all importance of vertices without
    outgoing links, is shared by all vertices alike.  Rounds go on until what flows along the links changes by less than ``tolerance`` in
    total.  Links of equal ends are combined first, and each round's values are written to the shared folder.
    """
    spark = links.sparkSession
    legs = links.groupBy("src", "dst").agg(F.sum("weight").cast("double").alias("weight"))
    leaving = legs.groupBy("src").agg(F.sum("weight").alias("leaving"))
    shares = write_table(legs.join(leaving, "src").select("src", "dst", (F.col("weight") / F.col("leaving")).alias("share")), scratch_path(spark, "shares"))
    ends = shares.select(F.col("src").alias("vertex")).unionByName(shares.select(F.col("dst").alias("vertex"))).distinct()
    flows = write_table(ends.select("vertex", F.lit(0.0).alias("flow")), scratch_path(spark, "flows"))
    n, total, change = flows.count(), 0.0, 1.0
    while n and change > tolerance:
        ranks = flows.select("vertex", "flow", (F.col("flow") + F.lit((1 - total) / n)).alias("rank"))
        passed = shares.join(ranks, F.col("src") == F.col("vertex")).select(F.col("dst").alias("vertex"), (damping * F.col("rank") * F.col("share")).alias("flow"), F.lit(0.0).alias("was"))
        both = passed.unionByName(ranks.select("vertex", F.lit(0.0).alias("flow"), F.col("flow").alias("was")))
        new = write_table(both.groupBy("vertex").agg(F.sum("flow").alias("flow"), F.sum("was").alias("was")), scratch_path(spark, "flows"))
        total, change = new.agg(F.sum("flow"), F.sum(F.abs(F.col("flow") - F.col("was")))).first()
        flows = new.select("vertex", "flow")
    return flows.select("vertex", (F.col("flow") + F.lit((1 - total) / max(n, 1))).alias("importance"))
