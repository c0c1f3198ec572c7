"""As-of joins: each row meets the version of its partner that was known at the row's time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_known(lookups: DataFrame, versions: DataFrame, period: str = "month") -> DataFrame:
    """(key, at, known_at): the latest version time before ``at`` for every distinct lookup that has one.

    ``lookups`` has (key, at) and ``versions`` (key, known_at), all timestamps.  Both are merged in time order within one calendar
    ``period`` of one key, so a hot key is spread over its periods; the last version of each period is then carried into the later ones.
    """
    asked = lookups.where("key IS NOT NULL AND at IS NOT NULL").distinct()
    events = asked.select("key", F.col("at").alias("time"), F.lit(None).cast("timestamp_ntz").alias("known_at")).unionByName(
        versions.select("key", F.col("known_at").alias("time"), "known_at").where("key IS NOT NULL AND time IS NOT NULL")
    ).withColumn("period", F.date_trunc(period, "time"))
    # a version as old as the lookup comes behind it: it was not known before
    in_period = Window.partitionBy("key", "period").orderBy("time", F.col("known_at").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    merged = events.select("key", "period", "time", "known_at", F.max("known_at").over(in_period).alias("latest")).where("known_at IS NULL")
    earlier = Window.partitionBy("key").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("key", "period").agg(F.max("known_at").alias("last")).select("key", "period", F.max("last").over(earlier).alias("carried"))
    found = merged.join(carried, ["key", "period"]).select("key", F.col("time").alias("at"), F.coalesce("latest", "carried").alias("known_at"))
    return found.where("known_at IS NOT NULL")


def as_of_join(rows: DataFrame, versions: DataFrame, key: str, at: Column, version_key: str, known_at: str, fields: Sequence[str | Column],
               period: str = "month") -> DataFrame:
    """``rows`` with known_at and ``fields`` of the latest version of their ``key`` known before ``at``; null where there is none.

    Versions with equal key and time must be copies.  Rows that share key and time are looked up once, so what is joined back is
    spread over the times of a hot key.
    """
    asked = rows.select(F.col(key).alias("key"), at.cast("timestamp_ntz").alias("at"))
    known = versions.select(F.col(version_key).alias("key"), F.col(known_at).alias("known_at"), *fields).dropDuplicates(["key", "known_at"])
    found = last_known(asked, known.select("key", "known_at"), period).join(known, ["key", "known_at"])
    found = found.withColumnRenamed("key", "_key").withColumnRenamed("at", "_at")
    return rows.join(found, (F.col(key) == F.col("_key")) & (at.cast("timestamp_ntz") == F.col("_at")), "left").drop("_key", "_at")
