"""Exact nearest neighbours by Euclidean distance, without comparing everything.

Candidates are grouped into cells around pivots, the nearest one each.  The triangle inequality bounds a query's distances to a cell from both
sides: the k smallest upper bounds limit how far its k-th neighbour can be, and cells that begin beyond that limit are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.tables import top_per_group
from fleetlens.operators.vectors import knn_blocked
from fleetlens.session import scratch_path
from fleetlens.sources.tables import write_table

PIVOTS = 128
# A query may visit every cell, so only this many are copied to their cells at a time.
QUERIES_AT_A_TIME = 256
# Distances are compared after rounding to six decimals, so cells this close to the limit are searched too.
MARGIN = 2e-6


def _distances(vectors: pd.Series, pivots: np.ndarray) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    return np.stack([np.sqrt(((rows - p) ** 2).sum(axis=1)) for p in pivots], axis=1)


def nearest_pivot(candidates: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``candidates`` (cid, cvec) with the nearest pivot (cell) and its distance."""

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                far = _distances(rows["cvec"], pivots)
                yield rows.assign(cell=far.argmin(axis=1).astype(np.int32), distance=far.min(axis=1))

    return candidates.select("cid", "cvec").mapInPandas(cells, "cid long, cvec array<double>, cell int, distance double")


def cells_to_search(queries: DataFrame, pivots: np.ndarray, nearest: list[np.ndarray], radius: np.ndarray, k: int) -> DataFrame:
    """(qid, qvec, cell) for every cell that may hold one of a query's ``k`` nearest candidates.

    ``nearest`` has the smallest distances of each cell's members to its pivot, up to ``k`` of them, and ``radius`` the largest.
    """
    owners = np.repeat(np.arange(len(pivots)), [len(x) for x in nearest])
    inner = np.concatenate(nearest)

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), QUERIES_AT_A_TIME):
                rows = batch.iloc[start : start + QUERIES_AT_A_TIME]
                far = _distances(rows["qvec"], pivots)
                upper = far[:, owners] + inner
                limit = np.partition(upper, k - 1, axis=1)[:, k - 1] if k <= upper.shape[1] else np.full(len(rows), np.inf)
                query, cell = np.nonzero((far - radius <= limit[:, None] + MARGIN) & np.isfinite(radius))
                yield rows.iloc[query].assign(cell=cell.astype(np.int32))

    return queries.select("qid", "qvec").mapInPandas(visits, "qid long, qvec array<double>, cell int")


def euclidean_neighbours(queries: DataFrame, candidates: DataFrame, k: int, n_pivots: int = PIVOTS) -> DataFrame:
    """(qid, rank, cid, distance): the ``k`` nearest candidates of every query, or all if there are fewer.

    ``queries`` has (qid, qvec) and ``candidates`` (cid, cvec).  Distances are rounded to six decimals; ties go to the smaller id.
    """
    spark = queries.sparkSession
    candidates = candidates.select("cid", F.col("cvec").cast("array<double>").alias("cvec"))
    queries = queries.select("qid", F.col("qvec").cast("array<double>").alias("qvec"))
    chosen = candidates.select("cvec").distinct().orderBy(F.xxhash64("cvec"), "cvec").limit(n_pivots).collect()
    if not chosen:
        return spark.createDataFrame([], "qid long, rank int, cid long, distance double")
    pivots = np.array([r.cvec for r in chosen], np.float64)
    homes = write_table(nearest_pivot(candidates, pivots), scratch_path(spark, "pivot_cells"))
    nearest, radius = [np.zeros(0)] * len(pivots), np.full(len(pivots), -np.inf)
    for r in top_per_group(homes.select("cell", "distance", "cid"), "cell", ["distance", "cid"], k).groupBy("cell").agg(F.collect_list("distance").alias("d")).collect():
        nearest[r.cell] = np.array(r.d)
    for r in homes.groupBy("cell").agg(F.max("distance").alias("radius")).collect():
        radius[r.cell] = r.radius
    visits = cells_to_search(queries, pivots, nearest, np.where(np.isfinite(radius), radius, np.nan), k)
    found = knn_blocked(visits, homes.select("cid", "cvec", "cell"), k, metric="euclidean", exclude_self=False, part="cell", max_parts=len(pivots))
    return found.select("qid", "rank", "cid", F.abs("sim").alias("distance"))
