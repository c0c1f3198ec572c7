"""Aggregation and table operators on small made-up tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetlens.operators.aggregations import agg_date_histogram, agg_histogram, agg_metrics, agg_nested, agg_terms
from fleetlens.operators.tables import link_audit, top_per_group


def test_terms_metrics_and_histograms(spark):
    df = spark.createDataFrame([("a", 1.0, 10), ("a", 3.0, 60000), ("b", None, None), (None, 2.0, 120000)], "k string, x double, m long")
    assert {r.k: r["count"] for r in agg_terms(df, "k").collect()} == {"a": 2, "b": 1, None: 1}
    m = {r.k: r for r in agg_metrics(df, "x", by=["k"], percentiles=[0.5]).collect()}
    assert m["a"].x_mean == 2.0 and m["a"].x_p50 == 2.0 and m["b"].x_count == 0 and m["b"].x_mean is None
    assert sorted((r.bucket_start, r["count"]) for r in agg_histogram(df, "m", 50000).collect()) == [(0, 1), (50000, 1), (100000, 1)]


def test_date_histogram_fills_between_first_and_last(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 5),), (dt.date(2025, 4, 2),), (None,)], "d date")
    got = [(r.month, r["count"]) for r in agg_date_histogram(df, "d").orderBy("month").collect()]
    assert got == [(dt.date(2025, 1, 1), 1), (dt.date(2025, 2, 1), 0), (dt.date(2025, 3, 1), 0), (dt.date(2025, 4, 1), 1)]


def test_nested_top_buckets(spark):
    df = spark.createDataFrame([(2024, "x"), (2024, "y"), (2024, "y"), (2024, "z"), (2025, "x")], "y int, t string")
    got = sorted((r.bucket, r["rank"], r.t, r["count"]) for r in agg_nested(df, "y", "t", 2).collect())
    assert got == [(2024, 1, "y", 2), (2024, 2, "x", 1), (2025, 1, "x", 1)]


def test_top_per_group_literal_and_column_k(spark):
    rows = [(1, i, float(i % 7)) for i in range(200)] + [(2, 1000, 5.0), (3, 2000, 1.0), (3, 2001, 1.0)]
    df = spark.createDataFrame(rows, "g long, id long, v double").withColumn("k", F.when(F.col("g") == 1, 4).otherwise(1))
    order = [F.col("v").desc(), F.col("id").asc()]
    lit = {(r.g, r["rank"]): r.id for r in top_per_group(df, "g", order, 4).collect()}
    assert [lit[(1, i)] for i in range(1, 5)] == [6, 13, 20, 27] and lit[(3, 1)] == 2000 and (3, 3) not in lit
    col = {(r.g, r["rank"]): r.id for r in top_per_group(df, "g", order, "k").collect()}
    assert [col[(1, i)] for i in range(1, 5)] == [6, 13, 20, 27] and col == {k: v for k, v in lit.items() if k[0] == 1 or k[1] == 1}


def test_link_audit(spark):
    parents = spark.createDataFrame([(1,), (2,), (3,)], "vid long")
    child = spark.createDataFrame([(10, 1), (11, 1), (12, 9), (13, None)], "tid long, vid long")
    got = sorted((r.kind, r.id) for r in link_audit(parents, child, "vid", "vid", "tid").collect())
    assert got == [("idle", 2), ("idle", 3), ("orphan", 12), ("used", 1)]
