"""As-of joins against a plain search through all versions."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from fleetlens.operators.asof import as_of_join

START = dt.datetime(2025, 1, 1)


def test_matches_a_plain_search_for_hot_and_rare_keys(spark):
    draw = random.Random(3)
    when = lambda: START + dt.timedelta(hours=draw.randrange(24 * 200))
    rows = [(i, 1 if draw.random() < 0.6 else draw.choice([2, 3, 4, None]), draw.choice([when(), when(), when(), None])) for i in range(800)]
    versions = {(draw.choice([1, 1, 2, 3, 9]), when()) for _ in range(60)} | {(3, rows[0][2] or START)}
    versions = [(k, t, None if n % 7 == 0 else f"v{n}") for n, (k, t) in enumerate(sorted(versions))]
    found = as_of_join(
        spark.createDataFrame(rows, "id long, owner long, at timestamp_ntz"), spark.createDataFrame(versions * 2, "key long, time timestamp_ntz, note string"),
        "owner", F.col("at"), "key", "time", ["note"],
    )
    expected = []
    for i, owner, at in rows:
        known = max(((t, n) for k, t, n in versions if at and k == owner and t < at), key=lambda x: x[0], default=(None, None))
        expected.append((i, owner, at, *known))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_without_versions_all_stay_unknown(spark):
    rows = spark.createDataFrame([(1, START)], "owner long, at timestamp_ntz")
    none = spark.createDataFrame([], "key long, time timestamp_ntz, note string")
    assert [tuple(r) for r in as_of_join(rows, none, "owner", F.col("at"), "key", "time", ["note"]).collect()] == [(1, START, None, None)]
