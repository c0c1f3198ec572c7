"""Session helpers: a local session for tools and tests, shared-folder lookup and size-checked broadcast."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000
# About how many words of text one task groups by document.
PART_WORDS = 500_000


def local_session(cores: int = 8, app: str = "fleetlens", shuffle_partitions: int | None = None) -> SparkSession:
    """A local session with the settings the library expects (UTC, AQE on, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables (``spark.checkpoint.dir``).

    Iterative jobs cut their lineage there and jobs without an explicit output folder write there.
    The setting is read from the session; a job fails clearly when it is missing.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register ``spark.checkpoint.dir`` with the SparkContext so ``DataFrame.checkpoint`` can use it."""
    return shared_dir(spark)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/fleetlens/{name}-{uuid.uuid4().hex[:12]}"


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is proven to be at most ``max_rows``.

    Larger inputs are returned unchanged, so the planner shuffles both sides instead
    (adaptive execution still splits skewed partitions).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame) -> DataFrame:
    """Split ``df`` over every core when it arrives in fewer partitions than cores.

    Used before costly per-row work (JSON parsing, tokenising) on inputs stored as a few large
    files; inputs that already have enough partitions pass through without a shuffle.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def dealt_texts(texts: DataFrame, id_col: str, words_col: str = "words") -> DataFrame:
    """Stored ``texts`` dealt by id into parts of about ``PART_WORDS`` words.

    Groups and windows by id need no further shuffle then, and their tasks need no more memory when there are more texts.
    """
    words = texts.agg(F.sum(F.size(words_col).cast("long"))).first()[0] or 0
    return texts.repartition(max(texts.sparkSession.sparkContext.defaultParallelism, math.ceil(words / PART_WORDS)), id_col)
