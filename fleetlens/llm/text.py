"""Shared text expressions and intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.session import scratch_path

# Space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def text_of(column: str) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder under ``spark.checkpoint.dir`` and read back.

    This cuts the lineage, so a lost executor costs no recomputation, and it forgets how the rows
    were partitioned, so a later join shuffles them anew and adaptive execution can split a hot key.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(docs: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``docs`` with a stored number for each row, since ids may be null or repeated, and that column's name, which no other has."""
    key = "row_key"
    while key in docs.columns:
        key += "_"
    return written(docs.withColumn(key, F.monotonically_increasing_id()), name), key
