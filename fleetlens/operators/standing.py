"""Requests that wait for documents: an index over the requests, looked up with each document's words.

Every request is filed under one of its own words, the longest.  A document that matches holds that word, so an equi-join of its distinct
words with the files finds all candidates, and only those are compared in full.  The join needs no state and works alike on
tables and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import tokens
from fleetlens.operators.search import QUERY_TOKEN_PATTERN
from fleetlens.session import broadcast_if_small

# Most filed words that every document's words are compared with before any is joined.
FEW_WORDS = 1_000


def file_requests(requests: DataFrame) -> DataFrame:
    """(query_id, target, filed, needles): the word that a request is filed under, and what a document's ``token_text`` must contain.

    'terms' need all their words, a trailing '*' marking a prefix; 'phrase' needs its words in a row; 'ranked' needs any word and is
    filed under each.  Requests without words are left out.
    """
    raw = F.regexp_extract_all(F.lower("query_text"), F.lit(QUERY_TOKEN_PATTERN), 0)
    plain = lambda x: F.regexp_replace(x, r"\*$", "")
    rows = requests.select("query_id", "target", "mode", raw.alias("raw")).where(F.size("raw") > 0).withColumn("words", F.transform("raw", plain))

    def longest(words: Column) -> Column:
        return F.array_max(F.transform(words, lambda x: F.struct(F.length(x).alias("length"), x.alias("word")))).word

    def needle(x: Column) -> Column:
        return F.when(x.endswith("*"), F.concat(F.lit(" "), plain(x))).otherwise(F.concat(F.lit(" "), x, F.lit(" ")))

    def entry(filed: Column, needles: Column) -> Column:
        return F.struct(filed.alias("filed"), needles.alias("needles"))

    phrase = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    entries = (
        F.when(F.col("mode") == "terms", F.array(entry(longest(F.col("raw")), F.transform("raw", needle))))
        .when(F.col("mode") == "phrase", F.array(entry(longest(F.col("words")), F.array(phrase))))
        .when(F.col("mode") == "ranked", F.transform(F.array_distinct("words"), lambda x: entry(x, F.array(needle(x)))))
    )
    return rows.select("query_id", "target", F.explode(entries).alias("entry")).select("query_id", "target", "entry.*")


def matching_requests(docs: DataFrame, text_col: str, filed: DataFrame, max_broadcast_rows: int = 100_000) -> DataFrame:
    """``docs`` with ``query_id``, one row for every filed request that a document matches; ``docs`` has a column ``target``.

    A 'ranked' request comes once for each of its words that the document holds.  ``docs`` may be a stream.
    """
    lengths = filed.where(F.col("filed").endswith("*")).select(F.length("filed")).distinct()
    few = [r[0] for r in filed.select("filed").distinct().limit(FEW_WORDS + 1).collect()]

    def heads_of(n: int) -> Column:
        """The first ``n`` characters of each word that has as many, marked as a prefix."""
        return F.transform(F.filter("_words", lambda x: F.length(x) >= n), lambda x: F.concat(F.substring(x, 1, n), F.lit("*")))

    heads = [heads_of(r[0] - 1) for r in lengths.collect()]
    keys = F.concat("_words", *heads)
    # Words that no request is filed under need no row, if these are few enough to be looked up in place.
    keys = F.array_intersect(keys, F.array(*[F.lit(x) for x in few])) if 0 < len(few) <= FEW_WORDS else F.array_distinct(keys)
    # Each text is read before its words become rows, and not again for every word.
    read = docs.select("*", tokens(text_col).alias("_words"))
    read = read.select(*docs.columns, F.concat(F.lit(" "), F.array_join("_words", " "), F.lit(" ")).alias("_text"), keys.alias("_keys"))
    # An outer explode, since Spark guards an inner one by a filter that would read the text a second time; the join drops its nulls.
    looked_up = read.select("*", F.explode_outer("_keys").alias("_word")).drop("_keys")
    files = broadcast_if_small(filed.withColumnRenamed("target", "_target"), max_broadcast_rows)
    found = looked_up.join(files, (F.col("_word") == F.col("filed")) & (F.col("target") == F.col("_target")))
    return found.where(F.forall("needles", lambda n: F.contains(F.col("_text"), n))).select(*docs.columns, "query_id")
