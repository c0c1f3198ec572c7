"""A training corpus from raw documents: drop toxic texts and copies, mix the sources and encode the texts.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame.  ``run`` writes every stage's result to the
shared folder and hands it to the next one, so a lost executor never repeats an earlier stage.

All stages read a null text as empty and judge repeated rows, or rows that share an id, one by one.  Among equals the smallest id stays, rows
without one come last.  Further columns are kept as they are, and an empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import byte_bpe, exact_dedup, mixing, near_dedup, toxicity
from fleetlens.llm.jobs import MULTILINGUAL_RANKS, TOXIC_SCORE
from fleetlens.llm.text import with_row_key, written
from fleetlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit."""
    rows, key = with_row_key(docs, "toxicity-rows")
    labels = read_table(spark, sf_dir, "labels").select(F.col("doc_id").alias("id"), "toxic")
    toxic = toxicity.score_texts(rows, labels, carried=(key,)).where(F.col("score") >= TOXIC_SCORE).select(key)
    return rows.join(toxic.hint("shuffle_hash"), key, "left_anti").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix of the sources takes them."""
    return mixing.take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document in place of its text, and whether they decode to the same bytes.

    Columns named token_ids or intact are replaced.
    """
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS))
    rows = docs.select(F.struct("*").alias("doc"), byte_bpe.encode_checked(F.col("text"), tokens).alias("coded"))
    others = [F.col(f"doc.`{c}`") for c in docs.columns if c not in ("text", "token_ids", "intact")]
    return rows.select(*others, F.col("coded.ids").alias("token_ids"), "coded.intact")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
