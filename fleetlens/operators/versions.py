"""Resolution of re-loaded documents to one version per key.

Documents arrive more than once: exact repeats, and corrected versions with a later load time.
Every function here is one grouping on the key with partial (map-side) aggregation, so a key
that holds a large share of the rows is combined before the shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.tables import write_table


def _fields(struct_col: str, fields: Sequence[str]) -> Column:
    return F.struct(*[F.col(f"{struct_col}.{f}").alias(f) for f in fields])


def latest_versions(
    docs: DataFrame,
    fields: Sequence[str],
    *,
    key: str = "id",
    order: str = "loaded_at",
    struct_col: str = "body",
    first_order_as: str | None = None,
    versions_as: str | None = None,
    first_fields_prefix: str | None = None,
    first_fields: Sequence[str] = (),
) -> DataFrame:
    """One row per ``key``: the fields of the row with the largest ``order`` value.

    Rows with equal key and order value must be identical, so ties are harmless.  Optional
    extras: the smallest order value, the number of distinct order values, and fields of the
    earliest version (prefixed).  Only the named fields are read, so nested-column pruning keeps
    large text fields out of the scan when they are not needed.
    """
    aggs = [F.max_by(_fields(struct_col, fields), order).alias("_cur"), F.max(order).alias(order)]
    if first_order_as:
        aggs.append(F.min(order).alias(first_order_as))
    if versions_as:
        aggs.append(F.count_distinct(order).alias(versions_as))
    if first_fields:
        aggs.append(F.min_by(_fields(struct_col, first_fields), order).alias("_first"))
    out = docs.groupBy(key).agg(*aggs)
    cols = [F.col(key)] + [F.col(f"_cur.{f}").alias(f) for f in fields] + [F.col(order)]
    if first_order_as:
        cols.append(F.col(first_order_as))
    if versions_as:
        cols.append(F.col(versions_as))
    if first_fields:
        prefix = first_fields_prefix or "first_"
        cols += [F.col(f"_first.{f}").alias(prefix + f) for f in first_fields]
    return out.select(*cols)


def version_counts(docs: DataFrame, *, key: str = "id", order: str = "loaded_at") -> DataFrame:
    """Per key: rows, distinct versions and exact repeats (rows beyond one per version)."""
    per_version = docs.groupBy(key, order).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_version.groupBy(key)
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .withColumn("exact_repeats", F.col("rows") - F.col("versions"))
    )


def merge_latest(frames: Sequence[DataFrame], key: str, order: Sequence[str]) -> DataFrame:
    """Union the frames and keep, per key, the row that is largest under ``order`` (compared in turn).

    Taking a maximum is associative, commutative and idempotent, so merging the same rows twice,
    or merging batches in any grouping, gives the same table.
    """
    frames = [f for f in frames if f is not None]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    cols = [c for c in union.columns if c != key]
    best = F.max_by(F.struct(*cols), F.struct(*order)).alias("_w")
    return union.groupBy(key).agg(best).select(key, *[F.col(f"_w.{c}").alias(c) for c in cols])


def snapshot_numbers(spark: SparkSession, root: str, complete: bool = True) -> list[int]:
    """Numbers of the snapshots under ``root``, ascending: the complete ones, or all that were begun.

    A snapshot is complete once Spark has written its success marker; what a failed write left behind is passed over.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    files = hadoop.Path(root).getFileSystem(spark._jsc.hadoopConfiguration())
    found = files.globStatus(hadoop.Path(f"{root}/version=*{'/_SUCCESS' if complete else ''}")) or []
    return sorted(int(re.search(r"version=([0-9]+)", f.getPath().toString().removeprefix(root))[1]) for f in found)


def _snapshots(spark: SparkSession, root: str) -> tuple[int | None, int]:
    """Number of the newest complete snapshot under ``root``, and the next free number."""
    return max(snapshot_numbers(spark, root), default=None), max(snapshot_numbers(spark, root, complete=False), default=0) + 1


def current_snapshot(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete snapshot of the table at ``root``, or None when there is none."""
    latest, _ = _snapshots(spark, root)
    return None if latest is None else spark.read.parquet(f"{root}/version={latest}")


def upsert_latest(batch: DataFrame, root: str, key: str, order: Sequence[str]) -> DataFrame:
    """Merge ``batch`` into the snapshot table at ``root`` and return the new current snapshot.

    Snapshots are folders ``version=<n>``; a merge reads the newest complete one and writes the next, so a
    failed write never damages the current snapshot.
    """
    spark = batch.sparkSession
    _, number = _snapshots(spark, root)
    current = current_snapshot(spark, root)
    merged = merge_latest([current, batch.select(*(current.columns if current is not None else batch.columns))], key, order)
    return write_table(merged, f"{root}/version={number}")
