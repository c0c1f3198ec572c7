"""Smaller operators: key numbering, validation rules, approximate metrics and the command line."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetlens.__main__ import main
from fleetlens.operators.aggregations import agg_metrics
from fleetlens.operators.quality import flag_problems
from fleetlens.operators.synth import draw, key_ordinals, synth_codes, uniform


def test_key_ordinals_are_dense_and_unique(spark):
    keys = spark.range(0, 5000, 7, numPartitions=6).select((F.col("id") * 3 + 11).alias("k")).union(
        spark.range(0, 50).select((F.col("id") * 21 + 11).alias("k"))  # repeated keys
    )
    ordinals, n = key_ordinals(keys, "k", buckets=16)
    rows = ordinals.collect()
    distinct = {r.k for r in keys.collect()}
    assert n == len(distinct) == len(rows)
    assert sorted(r.ordinal for r in rows) == list(range(n))


def test_draws_are_stable_and_uniform(spark):
    df = spark.range(0, 20000).select(draw(7, "slot", "id").alias("h"), uniform(7, "slot", "id").alias("u"))
    stats = df.agg(F.min("u"), F.max("u"), F.avg("u"), F.count_distinct("h")).first()
    assert 0 <= stats[0] < 0.001 and 0.999 < stats[1] < 1 and abs(stats[2] - 0.5) < 0.01 and stats[3] == 20000
    a = spark.range(0, 100, numPartitions=1).select(draw(7, "slot", "id").alias("h")).collect()
    b = spark.range(0, 100, numPartitions=9).select(draw(7, "slot", "id").alias("h")).collect()
    assert sorted(a) == sorted(b)
    codes = synth_codes(spark.range(0, 50), "code", "id", 1, [("letter", "XY"), ("number", (5, 6)), ("text", "-")]).collect()
    assert all(len(r.code) == 3 and r.code[0] in "XY" and r.code[1] in "56" and r.code[2] == "-" for r in codes)


def test_flag_problems_lists_each_broken_rule(spark):
    df = spark.createDataFrame([(1, None, 5), (2, 3, 50), (3, 4, 6)], "id long, a int, b int")
    rules = [("a_missing", F.col("a").isNull()), ("b_too_big", F.coalesce(F.col("b") > 10, F.lit(False)))]
    got = sorted((r.id, r.problem) for r in flag_problems(df, "id", rules).collect())
    assert got == [(1, "a_missing"), (2, "b_too_big")]


def test_approximate_metrics_within_rank_error(spark):
    df = spark.range(0, 10001).select((F.col("id") % 5).alias("g"), F.col("id").cast("double").alias("x"))
    exact = {r.g: r.x_p50 for r in agg_metrics(df, "x", by=["g"], percentiles=[0.5]).collect()}
    approx = {r.g: r.x_p50 for r in agg_metrics(df, "x", by=["g"], percentiles=[0.5], approx=True).collect()}
    for g in exact:
        assert abs(exact[g] - approx[g]) <= 10001 * 0.01


def test_command_line_lists_and_runs(capsys, spark, sf0001):
    assert main(["--list"]) == 0
    assert "oil_change_usage_by_type" in capsys.readouterr().out
    assert main(["vehicles_per_type", sf0001, "--show", "3"]) == 0
    assert "vehicle_type" in capsys.readouterr().out
