"""Tabular reports over parent/child tables: overdue rows, usage, link audits and top rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Rows kept per (group, salt) before the final ranking of a variable top-k.
SALT_BUCKETS = 64


def overdue_report(df: DataFrame, date_col: str, as_of: str, max_days: int, keep: Sequence[str],
                   age_as: str = "days_since") -> DataFrame:
    """Rows whose ``date_col`` is more than ``max_days`` days before ``as_of``, with their age in days."""
    age = F.datediff(F.lit(as_of).cast("date"), F.col(date_col)).cast("int")
    return df.where(F.col(date_col).isNotNull()).select(*keep, age.alias(age_as)).where(F.col(age_as) > max_days)


def usage_report(parent: DataFrame, child: DataFrame, parent_key: str, child_key: str, by: str,
                 measure: str, parent_count_as: str = "parents", child_count_as: str = "children",
                 measure_as: str = "total") -> DataFrame:
    """Per group of the parent: parent count, child count and child measure total (0 when none).

    The child is aggregated to one row per key before the join, so a key that holds a large
    share of the children costs one partial aggregate instead of a skewed join.
    """
    per_key = child.where(F.col(child_key).isNotNull()).groupBy(F.col(child_key).alias(parent_key)).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col(measure).cast("decimal(38,9)")).alias("_m")
    )
    joined = parent.join(per_key, parent_key, "left")
    return joined.groupBy(by).agg(
        F.count(F.lit(1)).alias(parent_count_as),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias(child_count_as),
        F.coalesce(F.sum("_m").cast("double"), F.lit(0.0)).alias(measure_as),
    )


def link_audit(parent_keys: DataFrame, child: DataFrame, parent_key: str, child_ref: str, child_id: str) -> DataFrame:
    """Rows (kind, id): 'used' and 'idle' parents, and 'orphan' children whose reference matches no parent."""
    refs = child.where(F.col(child_ref).isNotNull())
    ref_keys = refs.select(F.col(child_ref).alias(parent_key)).distinct()
    used = parent_keys.join(ref_keys, parent_key, "left_semi").select(F.lit("used").alias("kind"), F.col(parent_key).alias("id"))
    idle = parent_keys.join(ref_keys, parent_key, "left_anti").select(F.lit("idle").alias("kind"), F.col(parent_key).alias("id"))
    orphans = refs.join(parent_keys, refs[child_ref] == parent_keys[parent_key], "left_anti").select(
        F.lit("orphan").alias("kind"), F.col(child_id).alias("id")
    )
    return used.unionByName(idle).unionByName(orphans)


def top_per_group(df: DataFrame, by: Sequence[str] | str, order: Sequence[Column], k: int | str,
                  rank_as: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group under ``order``, numbered 1..k.

    With a literal ``k`` Spark keeps at most k rows per group in each map task before the
    shuffle (window group limit).  When ``k`` names a column the rows are first ranked within
    (group, salt) sub-groups, so no single task ever holds a whole hot group.
    """
    by = [by] if isinstance(by, str) else list(by)
    if isinstance(k, int):
        w = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn(rank_as, F.row_number().over(w)).where(F.col(rank_as) <= k)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(SALT_BUCKETS))
    w1 = Window.partitionBy(*by, "_salt").orderBy(*order)
    stage1 = df.withColumn("_salt", salt).withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= F.col(k))
    w2 = Window.partitionBy(*by).orderBy(*order)
    return stage1.drop("_salt", "_r").withColumn(rank_as, F.row_number().over(w2)).where(F.col(rank_as) <= F.col(k))
