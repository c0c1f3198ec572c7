"""Exact duplicates of texts, with frequent texts removed before any shuffle.

Texts are equal when they are identical after every run of white space is replaced by one space.
A text that fills a large share of the rows would put all its copies into one task.  A Misra-Gries
summary therefore finds the digests that may be frequent, one exact count confirms them, and the
confirmed ones (at most ``1 / FREQUENT_SHARE``) are broadcast: their copies are settled where they are
read.  All other digests are grouped by an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.text import SPACES, text_of
from fleetlens.session import ensure_checkpoint_dir

# A digest with at least this share of the rows is always found to be frequent.
FREQUENT_SHARE = 0.001


def text_digest(column: str) -> Column:
    """SHA-256 (lower-case hexadecimal) of the text with every run of white space as one space."""
    return F.sha2(F.regexp_replace(text_of(column), SPACES, " "), 256)


def frequent_digests(rows: DataFrame) -> DataFrame:
    """(digest, keeper, group_size) of digests that are frequent and occur more than once.

    ``rows`` has the columns digest and place, an orderable value that is least in the row to keep.
    """
    suspects = rows.stat.freqItems(["digest"], FREQUENT_SHARE).select(F.explode("digest_freqItems").alias("digest"))
    return (
        rows.join(F.broadcast(suspects), "digest")
        .groupBy("digest")
        .agg(F.min("place").alias("keeper"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
    )


def _place(id_col: str, *more: Column) -> Column:
    return F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), *more)


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, keep_id, group_size, kept and text_sha256.

    Of equal texts the row with the smallest id stays; rows without an id come last.  When that id is
    repeated, exactly one of its rows stays.  A null text equals the empty text.  An empty table gives an
    empty result, and further columns of ``docs`` are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = (
        docs.select(F.col(id_col).alias("id"), text_digest(text_col).alias("digest"))
        .select("digest", _place("id", F.monotonically_increasing_id().alias("row")).alias("place"))
        .checkpoint()
    )
    frequent = frequent_digests(rows).checkpoint()
    group = Window.partitionBy("digest")
    rare = rows.join(F.broadcast(frequent), "digest", "left_anti").select(
        "digest", "place", F.min("place").over(group).alias("keeper"), F.count(F.lit(1)).over(group).alias("group_size")
    )
    return rows.join(F.broadcast(frequent), "digest").unionByName(rare).select(
        F.col("place.id").alias(id_col),
        F.col("keeper.id").alias("keep_id"),
        "group_size",
        (F.col("place.row") == F.col("keeper.row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts: the row with the smallest id.

    Copies of frequent texts are dropped before the shuffle.  Nulls, repeated ids and empty tables are
    treated as in ``mark_copies``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("doc"), text_digest(text_col).alias("digest"), _place(id_col).alias("place"))
    frequent = frequent_digests(rows.select("digest", "place").checkpoint()).select("digest", "keeper").checkpoint()
    left = rows.join(F.broadcast(frequent), "digest", "left").where("keeper IS NULL OR place = keeper")
    first = F.row_number().over(Window.partitionBy("digest").orderBy("place"))
    return left.withColumn("nth", first).where("nth = 1").select("doc.*")
