"""Phrases whose words belong together, mined relationally from all occurrences (SETM).

A relation holds every occurrence of every frequent phrase of one length, as piece of text, position and phrase number, sorted by the first
two.  Two occurrences at successive positions of a piece overlap in all but their outer words, so a merge-join of the sorted relation with
itself, shifted by one position, lists the occurrences of phrases that are one word longer.  These are counted in groups; a semi-join with
the frequent groups gives the next relation.  A phrase can only be frequent if all its parts are, so nothing is lost.

Words are given numbers first, so that each step shuffles and compares numbers only.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.text import text_of, written
from fleetlens.operators.tables import top_per_group
from fleetlens.session import broadcast_if_small

PIECE_ENDS = r"[.,;:!?\x0A-\x0D]"
BLANKS = r"[\x20\x09]+"
LONGEST = 4
SMALLEST_COUNT = 30
# A phrase is part of a longer one if that makes up this share of its occurrences.
ABSORBED_PERCENT = 80
PHRASES_PER_LANGUAGE = 2_000
SCALE = 2_000_000
# Frequent phrases (a few numbers each) or words that are broadcast at most; more are joined by a shuffle.
MOST_BROADCAST = 1_000_000


def _pieces(docs: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    """(lang, words) of every piece of text, in order."""
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), text_of(text_col).alias("text"))
    pieces = texts.select("lang", F.explode(F.split("text", PIECE_ENDS)).alias("piece"))
    return pieces.select("lang", F.split(F.btrim("piece", F.lit(" \t")), BLANKS).alias("words"))


def _numbered(df: DataFrame, name: str) -> DataFrame:
    return written(df.withColumn("id", F.monotonically_increasing_id()), name)


def _frequent_groups(occurrences: DataFrame, least: int, name: str) -> DataFrame:
    """(first, second, n, id) of the pairs of phrase numbers that occur often enough."""
    return _numbered(occurrences.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least), name)


def _extended(occurrences: DataFrame, groups: DataFrame) -> DataFrame:
    """Occurrences of phrases that are one word longer than the frequent ``groups`` of ``occurrences``."""
    known = broadcast_if_small(groups.select("first", "second", "id"), MOST_BROADCAST)
    kept = occurrences.join(known, ["first", "second"]).select("piece", "position", "id")
    in_order = Window.partitionBy("piece").orderBy("position")
    merged = kept.select("piece", "position", F.col("id").alias("first"), F.lead("id").over(in_order).alias("second"), F.lead("position").over(in_order).alias("next"))
    return merged.where("next = position + 1").drop("next")


def frequent_phrases(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", *, longest: int = LONGEST, least: int = SMALLEST_COUNT
) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, length, n) of all phrases of up to ``longest`` words that occur ``least`` times in a language, and (lang, n) of all its words."""
    pieces = _pieces(docs, lang_col, text_col)
    spelled = pieces.select("lang", F.explode("words").alias("spelled")).where("spelled != ''").groupBy("lang", "spelled").agg(F.count(F.lit(1)).alias("n"))
    spelled = written(spelled.withColumn("word", F.translate("spelled", string.ascii_uppercase, string.ascii_lowercase)), "phrase-spellings")
    totals = spelled.groupBy("lang").agg(F.sum("n").alias("n"))
    words = _numbered(spelled.groupBy("lang", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "phrase-words")
    numbers = written(spelled.join(words.select("lang", "word", "id"), ["lang", "word"]).select("lang", "spelled", "id"), "phrase-numbers")
    numbers = broadcast_if_small(numbers, MOST_BROADCAST)

    # Successive words are joined within their piece before their rows are made, which saves a shuffle of all words.
    rows = pieces.where(F.size("words") > 1).withColumn("piece", F.monotonically_increasing_id())
    successive = F.arrays_zip(F.col("words").alias("a"), F.slice("words", F.lit(2), F.size("words")).alias("b"))
    rows = rows.select("lang", "piece", F.posexplode(successive).alias("position", "pair")).select("lang", "piece", "position", "pair.*")
    for side, name in (("a", "first"), ("b", "second")):
        rows = rows.join(numbers.select("lang", F.col("spelled").alias(side), F.col("id").alias(name)), ["lang", side])
    occurrences = written(rows.select("piece", "position", "first", "second"), "phrase-occurrences-2")

    shorter = words.select("id", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "n")
    found = [shorter.select("lang", "phrase", F.lit(1).alias("length"), "n")]
    for length in range(2, longest + 1):
        groups = _frequent_groups(occurrences, least, f"phrase-groups-{length}")
        begins = shorter.select(F.col("id").alias("first"), "lang", F.col("phrase").alias("begin"))
        ends = shorter.select(F.col("id").alias("second"), "last")
        shorter = groups.join(begins, "first").join(ends, "second").select("id", "lang", F.concat_ws(" ", "begin", "last").alias("phrase"), "last", "n")
        shorter = written(shorter, f"phrases-{length}")
        found.append(shorter.select("lang", "phrase", F.lit(length).alias("length"), "n"))
        if length < longest:
            occurrences = written(_extended(occurrences, groups), f"phrase-occurrences-{length + 1}")
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.unionByName(more)
    return phrases, totals


def _parts(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def _exact(x: Column) -> Column:
    return x.cast("decimal(38,0)")


def collocations(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", *, longest: int = LONGEST, least: int = SMALLEST_COUNT,
    absorbed_percent: int = ABSORBED_PERCENT, most: int = PHRASES_PER_LANGUAGE,
) -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Words are split at blanks within pieces, which end at punctuation and line ends, and A-Z count as a-z.  A phrase of 2 to ``longest`` words that occurs ``a`` times
    scores SCALE * a / (l + r), rounded down, where l and r count its two parts; of its possible cuts, the one with the lowest score counts,
    or the earliest of these.  Phrases that mostly occur within one longer phrase are left out.  Ranks go by score, then count, then phrase.

    ``n`` counts all words of the language.  A null language is called ``und``, a null text is empty, and repeated rows count each time.  An empty
    table gives an empty result, and further columns of ``docs`` are ignored.
    """
    phrases, totals = frequent_phrases(docs, lang_col, text_col, longest=longest, least=least)
    counts = phrases.select("lang", F.col("phrase").alias("part"), F.col("n").alias("count"))
    long = phrases.where("length > 1").select("lang", "phrase", "length", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    cut = long.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", _parts(F.col("words"), F.lit(1), F.col("k")).alias("left"), _parts(F.col("words"), F.col("k") + 1, F.col("length")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select("lang", F.col("part").alias(side), F.col("count").alias(name)), ["lang", side])
    cut = cut.withColumn("scaled", _exact(F.lit(SCALE)) * _exact(F.col("a"))).withColumn("parts", _exact(F.col("l")) + _exact(F.col("r")))
    scored = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("scaled div parts").alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.explode(F.sequence(F.lit(2), F.col("length") - 1)).alias("inner")
    within = long.where("length > 2").select("*", inner).select("*", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("inner") + 1)).alias("start"))
    within = within.groupBy("lang", _parts(F.col("words"), F.col("start"), F.col("inner")).alias("phrase")).agg(F.max("a").alias("longer"))
    absorbed = _exact(F.col("longer")) * 100 >= _exact(F.col("a")) * absorbed_percent
    scored = scored.join(within, ["lang", "phrase"], "left").where(~F.coalesce(absorbed, F.lit(False)))

    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.lit(most).alias("most"))
    best = top_per_group(scored, "lang", [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()], "most")
    return best.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
