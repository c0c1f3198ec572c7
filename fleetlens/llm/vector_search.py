"""Exact top-k search by inner product, with one KD-tree per shard.

Vectors are dealt into shards of bounded size.  A shard's tree halves its vectors at the median of the widest
dimension and keeps the tight bounding box of each node.  A query visits nodes in the order of the highest inner
product that their boxes allow and stops when that falls below its k-th best score.  Each query first searches one
shard; the k-th score found there is passed on to its search of all others.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import ensure_checkpoint_dir

SHARD_ROWS = 8_192
LEAF_ROWS = 64


class BoxTree:
    """KD-tree over the rows of ``points``; node i has the children 2i + 1 and 2i + 2."""

    def __init__(self, points: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.rows: dict[int, np.ndarray] = {}  # of leaves
        boxes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        waiting = [(0, np.arange(len(points)))]
        while waiting:
            node, rows = waiting.pop()
            low, high = points[rows].min(axis=0), points[rows].max(axis=0)
            boxes[node] = low, high
            if len(rows) <= leaf_rows or not (high > low).any():
                self.rows[node] = rows
                continue
            middle = len(rows) // 2
            rows = rows[np.argpartition(points[rows, np.argmax(high - low)], middle)]
            waiting += [(2 * node + 1, rows[:middle]), (2 * node + 2, rows[middle:])]
        self.nodes = {node: i for i, node in enumerate(boxes)}
        self.low, self.high = (np.stack(x) for x in zip(*boxes.values(), strict=True))

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and node, the highest inner product with any point of the node's box."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T


def best_first(tree: BoxTree, points: np.ndarray, ids: np.ndarray, query: np.ndarray, bounds: np.ndarray, own: int, k: int, least: float):
    """(ids, scores) of the k best points other than ``own``; those that score below ``least`` may be left out."""
    best_ids, best = ids[:0], np.zeros(0)
    heap = [(-bounds[tree.nodes[0]], 0)]
    while heap and -heap[0][0] >= least:  # an equal score may still win by its smaller id
        _, node = heapq.heappop(heap)
        if node not in tree.rows:
            for child in (2 * node + 1, 2 * node + 2):
                heapq.heappush(heap, (-bounds[tree.nodes[child]], child))
            continue
        rows = tree.rows[node]
        scores = points[rows] @ query
        good = (scores >= least) & (ids[rows] != own)
        if good.any():
            best_ids, best = np.concatenate([best_ids, ids[rows][good]]), np.concatenate([best, scores[good]])
            order = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[order], best[order]
            if len(best) == k:
                least = max(least, best[-1])
    return best_ids, best


def _search(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Search each query's shard: (query_id, vec_id, score)."""

    def shard(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        found = [(np.zeros(0, np.int64),) * 3]
        if len(asked) and len(stored):
            points, ids = np.stack(stored["vector"]).astype(float), stored["id"].to_numpy()
            tree = BoxTree(points)
            for start in range(0, len(asked), 1_000):
                block = asked.iloc[start : start + 1_000]
                wanted = np.stack(block["vector"]).astype(float)
                for own, least, query, bounds in zip(block["id"], block["least"], wanted, tree.bounds(wanted), strict=True):
                    best_ids, best = best_first(tree, points, ids, query, bounds, own, k, least)
                    found.append((np.full(len(best), own), best_ids, best.astype(np.int64)))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    keys = ("size", "shard")
    return queries.groupBy(*keys).cogroup(vectors.groupBy(*keys)).applyInPandas(shard, "query_id long, vec_id long, score long")


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The k rows of ``vectors`` with the highest inner product for each query: query_id, rank, vec_id, score.

    Both tables have the columns id (long) and vector (array of long).  Ties go to the smaller id.  Rows with the
    query's own id are left out.  A null id or vector takes no part, and only vectors of equal length are compared.  Results are exact
    while scores stay below 2^53.  Repeated rows count each; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    whole = "id IS NOT NULL AND size(vector) > 0"
    stored = vectors.select("id", "vector").where(whole).checkpoint()
    shards = max(1, math.ceil(stored.count() / SHARD_ROWS))
    own_shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    stored = stored.withColumn("size", F.size("vector")).withColumn("shard", own_shard)
    asked = queries.select("id", "vector").where(whole).withColumn("size", F.size("vector")).withColumn("shard", own_shard)
    found = _search(asked.withColumn("least", F.lit(float("-inf"))), stored, k)
    if shards > 1:
        found = found.checkpoint()
        kth = found.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count(F.lit(1)) >= k, F.min("score").cast("double")).alias("least"))
        others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != F.col("shard"))
        rest = asked.join(kth, "id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
        found = found.unionByName(_search(rest.withColumn("shard", F.explode(others)), stored, k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
