"""Successive rows of a key, such as a vehicle's trips in the order they were driven."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_successor(rows: DataFrame, key: str, day: str, tie: str, fields: Sequence[str], successor_as: str = "successor") -> DataFrame:
    """Every row that another row of its ``key`` follows, with that row's ``day`` and ``fields`` as a struct.

    Rows are ordered by ``day``, ties by ``tie``, which must be unique.  Rows with a null key or day are left out.  They are ordered
    within single days of a key first; only each day's first and last row meet those of other days, so no task sorts all rows of a hot key.
    """
    rows = rows.where(F.col(key).isNotNull() & F.col(day).isNotNull())
    item = F.struct(day, *fields)
    in_day = Window.partitionBy(key, day).orderBy(tie)
    ordered = rows.withColumn(successor_as, F.lead(item).over(in_day)).withColumn("_place", F.row_number().over(in_day))
    inner = ordered.where(F.col(successor_as).isNotNull()).drop("_place")
    edges = ordered.where((F.col("_place") == 1) | F.col(successor_as).isNull()).withColumn("_last", F.col(successor_as).isNull())
    over_days = Window.partitionBy(key).orderBy(day, tie)
    across = edges.withColumn(successor_as, F.lead(item).over(over_days)).where(F.col("_last") & F.col(successor_as).isNotNull())
    return inner.unionByName(across.drop("_place", "_last"))
