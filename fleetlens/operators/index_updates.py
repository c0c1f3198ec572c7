"""A stored full-text index that takes deliveries of documents and writes only what changed.

Every delivery adds one table with the entries of the documents whose words it changed.  A document's entries are those of
the latest delivery that changed it, so older tables are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.text import tokens
from fleetlens.operators.versions import snapshot_numbers
from fleetlens.session import broadcast_if_small
from fleetlens.sources.tables import write_table

DOCUMENT = ["index", "id"]
# Documents that changed more than once are broadcast up to this number.
MOST_BROADCAST = 5_000_000
ENTRIES = "index string, id bigint, words_digest string, changed_in date, term string, tf bigint, positions array<int>"


def _deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Entries of all complete deliveries, with the delivery's number as version."""
    paths = [f"{root}/version={n}" for n in snapshot_numbers(spark, root)]
    schema = f"{ENTRIES}, version int"
    return spark.read.schema(schema).option("basePath", root).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _latest_changes(entries: DataFrame) -> DataFrame:
    """(index, id, version, words_digest) of the latest change of every document."""
    return entries.groupBy(*DOCUMENT).agg(F.max("version").alias("version"), F.max_by("words_digest", "version").alias("words_digest"))


def _places(words: Column) -> Column:
    """Every distinct word with its ascending positions, found within the document's row, so that no words are shuffled."""
    places = F.sort_array(F.transform(words, lambda word, i: F.struct(word.alias("term"), i.alias("position"))))

    def runs(x: Column) -> Column:
        """One entry for each run of equal terms in the sorted places ``x``."""
        starts = F.filter(F.transform(x, lambda p, i: F.when((i == 0) | (p.term != F.get(x, i - 1).term), i)), lambda i: i.isNotNull())
        entry = lambda s, start, k: F.struct(F.get(x, start).term.alias("term"), F.slice(x, start + 1, F.coalesce(F.get(s, k + 1), F.size(x)) - start).position.alias("positions"))
        return F.flatten(F.transform(F.array(starts), lambda s: F.transform(s, lambda start, k: entry(s, start, k))))

    return F.flatten(F.transform(F.array(places), runs))


def apply_delivery(delivery: DataFrame, root: str, changed_in: str) -> None:
    """Bring the index at ``root`` up to date with ``delivery``, one row (index, id, text) for each delivered document.

    Documents whose sequence of words is the same as before are left as they are, so a delivery can be applied again.
    A document without words gets a single entry without a term, which hides its earlier ones.
    """
    spark = delivery.sparkSession
    digest = F.sha2(F.array_join("words", " "), 256)
    arrived = delivery.select(*DOCUMENT, tokens("text").alias("words")).withColumn("words_digest", digest)
    before = _latest_changes(_deliveries(spark, root)).select(*DOCUMENT, F.col("words_digest").alias("before"))
    changed = arrived.join(before, DOCUMENT, "left").where(F.col("words_digest") != F.coalesce("before", F.sha2(F.lit(""), 256)))
    entries = changed.select(*DOCUMENT, "words_digest", F.explode_outer(_places(F.col("words"))).alias("entry"))
    positions = F.coalesce("entry.positions", F.array().cast("array<int>")).alias("positions")
    rows = entries.select(*DOCUMENT, "words_digest", F.lit(changed_in).cast("date").alias("changed_in"), "entry.term", F.size(positions).cast("long").alias("tf"), positions)
    write_table(rows, f"{root}/version={max(snapshot_numbers(spark, root, complete=False), default=0) + 1}")


def current_entries(spark: SparkSession, root: str) -> DataFrame:
    """The index as it stands: (index, id, term, tf, positions, changed_in), the last being the date of the document's latest change."""
    entries = _deliveries(spark, root)
    # Few documents change more than once: only these are looked up, so the entries stay where they are.
    changes = entries.groupBy(*DOCUMENT).agg(F.max("version").alias("latest"), F.min("version").alias("earliest"))
    again = broadcast_if_small(changes.where("earliest < latest").drop("earliest"), MOST_BROADCAST)
    current = entries.dropna(subset=[*DOCUMENT, "term"]).join(again, DOCUMENT, "left").where("latest IS NULL OR version = latest")
    return current.select(*DOCUMENT, "term", "tf", "positions", "changed_in")
