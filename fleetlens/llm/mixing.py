"""Mixing sources to target weights by dependent rounding.

Every document of a source should be taken target / source size times on average.  The whole part of that
number is certain; what is left is a probability.  Two documents at a time exchange probability in a random direction,
weighted by their sizes so that the expected words stay the same, until one of the two is settled.  A group of
documents thus ends with at most one unsettled document.  Groups are parts of one source; their unsettled documents
meet in larger groups, level by level, until each source has one, which is drawn.  The words taken from a source
therefore miss its target by less than one document.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.text import WORD, text_of
from fleetlens.session import broadcast_if_small, ensure_checkpoint_dir

# Documents of one source that are settled together, and unsettled documents that then meet.
GROUP_ROWS = 2_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, limit: float) -> DataFrame:
    """(source, source_rows, source_size, target) for rows of (source, size).

    Sources in code-point order, null last, take ``weights`` in turn and divide ``share`` times the whole size in
    that proportion.  No target exceeds ``limit`` times its source's size; the excess goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("source_rows"), F.sum("size").alias("source_size"))
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (nth - 1) % len(weights) + 1)
    # Sources reach their limit in the order of limit / weight.  The words per unit of weight that the rest share
    # hold from the first source that stays below its limit.
    ranked = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(limit))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = ranked.withColumn("level", left / F.sum("weight").over(after)).withColumn(
        "level", F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    )
    target = F.least(F.col("most"), F.first("level", ignorenulls=True).over(everything) * F.col("weight"))
    return level.select("source", "source_rows", "source_size", target.alias("target"))


def settle(group: pd.DataFrame) -> pd.DataFrame:
    """Exchange probability between documents until at most one of the group is unsettled.

    Columns: size, chance (from 0 to 1) and draw (from 0 to 1).  Settled rows have the chance 0 or 1.
    """
    group = group.sort_values(["size", "id", "draw"], ascending=[False, True, True], kind="stable")
    sizes, chances, draws = group["size"].tolist(), group["chance"].tolist(), group["draw"].tolist()
    held = -1
    for i, chance in enumerate(chances):
        if not 0.0 < chance < 1.0:
            continue
        if sizes[i] == 0:  # holds no words, so nobody can take over its share
            chances[i] = float(draws[i] < chance)
            continue
        if held < 0:
            held = i
            continue
        a, b, s, t = chances[held], chance, sizes[held], sizes[i]
        up, down = min((1 - a) * s, b * t), min(a * s, (1 - b) * t)  # words that the held document can gain or lose
        if draws[i] * (up + down) < down:
            a, b = (1.0, b - up / t) if (1 - a) * s <= b * t else (a + up / s, 0.0)
        else:
            a, b = (0.0, b + down / t) if a * s <= (1 - b) * t else (a - down / s, 1.0)
        chances[held], chances[i] = min(max(a, 0.0), 1.0), min(max(b, 0.0), 1.0)
        if not 0.0 < chances[held] < 1.0:
            held = i if 0.0 < chances[i] < 1.0 else -1
    return group.assign(chance=chances)


def _draw(seed: int) -> Column:
    return (F.pmod(F.xxhash64("id", "size", F.lit(seed)), F.lit(1 << 40)) + 0.5) / float(1 << 40)


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    limit: float = 2.0,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each row of ``docs``: its id, size, source_size, target and copies.

    Size is the number of words; a null text has none.  Rows without a source form a source of their own.  The same
    rows and seed give the same mix however they are partitioned.  An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    size = F.regexp_count(text_of(text_col), F.lit(WORD)).cast("long")
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size")).checkpoint()
    targets = source_targets(rows, weights, share, limit).checkpoint()
    named = targets.withColumnRenamed("source", "named")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    parts = F.ceil(F.col("source_rows") / GROUP_ROWS)
    left = (
        rows.join(broadcast_if_small(named), F.col("source").eqNullSafe(F.col("named")))
        .withColumn("whole", F.floor(rate).cast("int"))
        .withColumn("chance", rate - F.floor(rate))
        .withColumn("part", F.pmod(F.xxhash64("id", F.lit(seed)), parts))
        .select("id", "source", "size", "source_size", "target", "whole", "chance", "part")
    )
    most = targets.agg(F.max("source_rows")).first()[0] or 1
    parts_left, settled = math.ceil(most / GROUP_ROWS), None
    open_row = (F.col("chance") > 0) & (F.col("chance") < 1)
    for step in range(64):
        schema = left.schema.simpleString()[len("struct<"):-1].replace(":", " ") + ", draw double"
        done = left.withColumn("draw", _draw(seed + step)).groupBy("source", "part").applyInPandas(settle, schema).drop("draw").checkpoint()
        if parts_left <= 1:
            last = done.withColumn("chance", F.when(open_row, (_draw(seed - 1) < F.col("chance")).cast("double")).otherwise(F.col("chance")))
            settled = last if settled is None else settled.unionByName(last)
            break
        settled = done.where(~open_row) if settled is None else settled.unionByName(done.where(~open_row))
        left = done.where(open_row).withColumn("part", F.floor(F.col("part") / GROUP_ROWS))
        parts_left = math.ceil(parts_left / GROUP_ROWS)
    return settled.select(
        F.col("id").alias(id_col), "size", "source_size", "target", (F.col("whole") + F.col("chance").cast("int")).alias("copies")
    )


def take_mix(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` as the mix takes them: each row as many times as ``mix_sources`` says.  Rows that share an id are taken alike."""
    copies = mix_sources(docs, id_col=id_col, **options).where("copies > 0").groupBy(F.col(id_col).alias("taken")).agg(F.max("copies").alias("copies"))
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id")).join(copies, F.col("id").eqNullSafe(F.col("taken")))
    return rows.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
