"""Words of a corpus that are spelled much like given words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.tables import top_per_group

# Edits allowed at most; short words allow fewer, see ``allowed_edits``.
MAX_EDITS = 2


def allowed_edits(length: Column) -> Column:
    """The largest number of edits that is below half the word's length, up to ``MAX_EDITS``."""
    return F.least(F.lit(MAX_EDITS), F.floor((length - 1) / 2)).cast("int")


def _piece_start(length: Column, edits: Column, piece: Column) -> Column:
    return F.floor(piece * length / (edits + 1)).cast("int")


def _pieces(words: DataFrame) -> DataFrame:
    """(group, word, length, piece, part): each word cut into one piece more than it allows edits."""
    edits = allowed_edits(F.col("length"))
    rows = words.withColumn("length", F.length("word")).where("length > 2").withColumn("piece", F.explode(F.sequence(F.lit(0), edits)))
    start, end = (_piece_start(F.col("length"), edits, F.col("piece") + i) for i in (0, 1))
    return rows.withColumn("part", F.substring("word", start + 1, end - start))


def _windows(vocabulary: DataFrame, lengths: DataFrame) -> DataFrame:
    """(group, other, length, piece, part): where a word would hold each piece of a word of ``length``, shifted by up to the allowed edits."""
    edits = allowed_edits(F.col("length"))
    size = F.length("other")
    near = F.explode(F.sequence(size - MAX_EDITS, size + MAX_EDITS))
    rows = vocabulary.select("group", "other", near.alias("length")).join(F.broadcast(lengths), "length")
    rows = rows.where((F.col("length") > 2) & (F.abs(F.col("length") - size) <= edits))
    rows = rows.withColumn("piece", F.explode(F.sequence(F.lit(0), edits))).withColumn("shift", F.explode(F.sequence(-edits, edits)))
    start, end = (_piece_start(F.col("length"), edits, F.col("piece") + i) for i in (0, 1))
    at = start + F.col("shift")
    rows = rows.where((at >= 0) & (at + end - start <= size))
    return rows.select("group", "other", "length", "piece", F.substring("other", at + 1, end - start).alias("part"))


def similar_words(words: DataFrame, vocabulary: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` closest other spellings of each word: (group, word, rank, suggestion, distance, documents).

    ``words`` has distinct (group, word) and ``vocabulary`` distinct (group, word, documents).  Distance counts inserted, deleted and
    replaced characters; ties go to words of more documents, then to the first in code-point order.  A word with at most e edits keeps
    one of e + 1 pieces whole, shifted by at most e places.  So only words that share a piece are compared, and none is missed.
    """
    pieces = _pieces(words)
    # a group of words has as many lengths as its longest word has characters
    lengths = words.select(F.length("word").alias("length")).distinct()
    places = _windows(vocabulary.select("group", F.col("word").alias("other")), lengths)
    pairs = pieces.join(places, ["group", "length", "piece", "part"]).where("word != other").select("group", "word", "other").distinct()
    close = pairs.withColumn("distance", F.levenshtein("word", "other")).where(F.col("distance") <= allowed_edits(F.length("word")))
    found = close.join(vocabulary.select("group", F.col("word").alias("other"), "documents"), ["group", "other"])
    ranked = top_per_group(found, ["group", "word"], [F.col("distance"), F.col("documents").desc(), F.col("other")], k)
    return ranked.select("group", "word", "rank", F.col("other").alias("suggestion"), "distance", "documents")
