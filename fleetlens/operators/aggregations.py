"""Document-style aggregations: terms, metrics, histograms, date histograms and nested buckets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.numeric import exact_mean


def agg_terms(df: DataFrame, field: str, metrics: Mapping[str, Column] | None = None,
              count_as: str = "count") -> DataFrame:
    """One bucket per distinct value of ``field`` (null is a bucket) with its row count and metrics."""
    aggs = [F.count(F.lit(1)).alias(count_as)] + [c.alias(n) for n, c in (metrics or {}).items()]
    return df.groupBy(field).agg(*aggs)


def agg_metrics(df: DataFrame, field: str, by: Sequence[str] = (), percentiles: Sequence[float] = (),
                approx: bool = False, accuracy: int = 10_000, prefix: str | None = None) -> DataFrame:
    """Count, min, max, sum, mean and percentiles of ``field`` per group.

    Exact percentiles interpolate linearly at position p·(n−1); ``approx`` uses Spark's
    rank-error-bounded sketch instead (error at most n/accuracy in rank).
    """
    p = prefix if prefix is not None else f"{field}_"
    c = F.col(field)
    aggs = [
        F.count(c).alias(p + "count"),
        F.min(c).alias(p + "min"),
        F.max(c).alias(p + "max"),
        F.sum(c).alias(p + "sum"),
        exact_mean(c).alias(p + "mean"),
    ]
    for q in percentiles:
        name = p + f"p{round(q * 100):d}"
        aggs.append((F.percentile_approx(c, q, accuracy) if approx else F.percentile(c, q)).cast("double").alias(name))
    return df.groupBy(*by).agg(*aggs)


def agg_histogram(df: DataFrame, field: str, width: int, bucket_as: str = "bucket_start",
                  count_as: str = "count") -> DataFrame:
    """Rows per fixed-width bucket [lo, lo + width); null values are skipped, empty buckets not listed."""
    lo = (F.floor(F.col(field) / F.lit(width)) * F.lit(width)).cast("bigint")
    return df.where(F.col(field).isNotNull()).groupBy(lo.alias(bucket_as)).agg(F.count(F.lit(1)).alias(count_as))


def agg_date_histogram(df: DataFrame, field: str, unit: str = "month", fill: bool = True,
                       bucket_as: str = "month", count_as: str = "count") -> DataFrame:
    """Rows per calendar bucket; with ``fill`` every bucket between the first and last one is listed (0 when empty)."""
    bucket = F.date_trunc(unit, F.col(field)).cast("date")
    counts = df.where(F.col(field).isNotNull()).groupBy(bucket.alias(bucket_as)).agg(F.count(F.lit(1)).alias(count_as))
    if not fill:
        return counts
    step = F.expr(f"INTERVAL 1 {unit.upper()}")
    span = counts.agg(F.min(bucket_as).alias("lo"), F.max(bucket_as).alias("hi")).where(F.col("lo").isNotNull())
    calendar = span.select(F.explode(F.sequence("lo", "hi", step)).alias(bucket_as))
    return calendar.join(counts, bucket_as, "left").select(
        bucket_as, F.coalesce(F.col(count_as), F.lit(0)).cast("bigint").alias(count_as)
    )


def agg_nested(df: DataFrame, outer: Column | str, inner: str, size: int, outer_as: str = "bucket",
               count_as: str = "count", rank_as: str = "rank") -> DataFrame:
    """The ``size`` largest inner buckets of every outer bucket, ties by inner value ascending."""
    outer_col = F.col(outer) if isinstance(outer, str) else outer
    counts = df.groupBy(outer_col.alias(outer_as), F.col(inner)).agg(F.count(F.lit(1)).alias(count_as))
    w = Window.partitionBy(outer_as).orderBy(F.col(count_as).desc(), F.col(inner).asc())
    return counts.withColumn(rank_as, F.row_number().over(w)).where(F.col(rank_as) <= size)


def agg_facets(df: DataFrame, by: str, outer: str, inner: str, size: int, metrics: Mapping[str, Column] | None = None,
               outer_count_as: str = "outer_count", count_as: str = "count", rank_as: str = "rank") -> DataFrame:
    """For every ``by``, its ``size`` most frequent outer values, broken down by inner value (null is a value), with metrics.

    Both levels are grouping sets of one pass over ``df``.  Rows without an outer value are skipped; ties go to the smaller outer value.
    """
    aggs = [F.count(F.lit(1)).alias(count_as), F.grouping(inner).alias("_all")] + [c.alias(n) for n, c in (metrics or {}).items()]
    levels = df.where(F.col(outer).isNotNull()).groupingSets([[by, outer], [by, outer, inner]], by, outer, inner).agg(*aggs)
    whole = F.max(F.when(F.col("_all") == 1, F.col(count_as))).over(Window.partitionBy(by, outer))
    order = Window.partitionBy(by).orderBy(F.col(outer_count_as).desc(), F.col(outer).asc())
    ranked = levels.withColumn(outer_count_as, whole).withColumn(rank_as, F.dense_rank().over(order))
    return ranked.where((F.col(rank_as) <= size) & (F.col("_all") == 0)).drop("_all")
