"""Full-text search over a text column: positional index, boolean/prefix match, phrases and BM25.

Two execution styles are offered:

* scan style (``match_terms``, ``phrase_occurrences``, ``bm25_rank``) evaluates one query while
  reading the corpus: no shuffle beyond two tiny global aggregates;
* index style (``build_text_index``, ``run_search_requests``) joins many stored requests to
  the postings, so a document is only touched when it holds a query term.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import count_matches, token_text, tokens
from fleetlens.operators.tables import top_per_group
from fleetlens.session import broadcast_if_small, ensure_checkpoint_dir

# BM25 parameters.
BM25_K1 = 1.2
BM25_B = 0.75
# A query token followed by '*' is a prefix.
QUERY_TOKEN_PATTERN = r"[\p{L}\p{N}]+\*?"


def query_tokens(text: str | None) -> list[str]:
    """Tokenise a query string the same way as documents (Python side, for literal queries)."""
    import regex

    return regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())


def tokenize(df: DataFrame, id_col: str, text_col: str, term_as: str = "term", pos_as: str = "pos") -> DataFrame:
    """One row per token occurrence: (id, pos, term), positions from 0."""
    return df.select(F.col(id_col), F.posexplode(tokens(text_col)).alias(pos_as, term_as))


def build_text_index(df: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Positional postings (term, id, tf, positions) and document lengths (id, dl).

    Grouping is on (term, id), so a term found in every document is still spread over all tasks.
    """
    toks = tokenize(df, id_col, text_col)
    postings = toks.groupBy("term", id_col).agg(
        F.count(F.lit(1)).alias("tf"), F.sort_array(F.collect_list(F.col("pos").cast("int"))).alias("positions")
    )
    lengths = df.select(F.col(id_col), F.size(tokens(text_col)).cast("bigint").alias("dl")).where(F.col("dl") > 0)
    return postings, lengths


# ----------------------------------------------------------------------------- scan style


def match_terms(text_col: str | Column, all_of: Sequence[str] = (), any_of: Sequence[str] = (),
                none_of: Sequence[str] = ()) -> Column:
    """Boolean predicate over the tokens of ``text_col``; a trailing '*' marks a prefix.

    An empty list imposes nothing; null text has no tokens.
    """
    text = token_text(text_col)

    def has(term: str) -> Column:
        if term.endswith("*"):
            return F.instr(text, " " + term[:-1].lower()) > 0
        return F.instr(text, " " + term.lower() + " ") > 0

    conds = [has(t) for t in all_of]
    if any_of:
        conds.append(reduce(lambda a, b: a | b, [has(t) for t in any_of]))
    conds += [~has(t) for t in none_of]
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def phrase_occurrences(text_col: str | Column, phrase: str | Sequence[str]) -> Column:
    """Number of positions where the phrase's tokens start, consecutively, in the text."""
    words = query_tokens(phrase) if isinstance(phrase, str) else [w.lower() for w in phrase]
    if not words:
        return F.lit(0).cast("bigint")
    return count_matches(token_text(text_col), " " + " ".join(words) + " ")


def term_frequency(text: Column, term: str) -> Column:
    """Occurrences of ``term`` in a ``token_text`` column."""
    return count_matches(text, f" {term} ")


def bm25_rank(df: DataFrame, id_col: str, text_col: str, query: str, k: int,
              rank_as: str = "rank", score_as: str = "score") -> DataFrame:
    """Top ``k`` documents for ``query`` by BM25, scores rounded to six decimals, ties by id.

    One pass computes each document's length and query-term counts (checkpointed, a few numbers
    per document); corpus statistics N, avgdl and df are then a single global aggregate read back as
    scalars, and the ranking is a distributed top-k.
    """
    terms = sorted(set(query_tokens(query)))
    spark = df.sparkSession
    if not terms:
        return spark.createDataFrame([], f"{rank_as} int, {id_col} bigint, {score_as} double")
    staged = df.select(F.col(id_col), token_text(text_col).alias("_text"), F.size(tokens(text_col)).alias("_dl"))
    per_doc = staged.select(
        F.col(id_col),
        "_dl",
        *[term_frequency(F.col("_text"), t).alias(f"_tf{i}") for i, t in enumerate(terms)],
    ).where(F.col("_dl") > 0)
    ensure_checkpoint_dir(spark)
    per_doc = per_doc.checkpoint()
    stats = per_doc.agg(
        F.count(F.lit(1)).alias("n"), F.avg("_dl").alias("avgdl"),
        *[F.count(F.when(F.col(f"_tf{i}") > 0, 1)).alias(f"df{i}") for i in range(len(terms))],
    ).first()
    n_docs, avgdl = stats["n"], stats["avgdl"]
    if not n_docs:
        return spark.createDataFrame([], f"{rank_as} int, {id_col} bigint, {score_as} double")
    parts = []
    for i in range(len(terms)):
        df_t = stats[f"df{i}"]
        idf = math.log(1.0 + (n_docs - df_t + 0.5) / (df_t + 0.5))
        tf = F.col(f"_tf{i}").cast("double")
        norm = F.lit(BM25_K1) * (F.lit(1 - BM25_B) + F.lit(BM25_B) * F.col("_dl") / F.lit(avgdl))
        parts.append(F.when(tf > 0, F.lit(idf) * tf * F.lit(BM25_K1 + 1) / (tf + norm)).otherwise(F.lit(0.0)))
    score = F.round(reduce(lambda a, b: a + b, parts), 6)
    scored = per_doc.select(F.col(id_col), score.alias(score_as), F.lit(0).alias("_all")).where(F.col(score_as) > 0)
    # one ranking over the whole corpus; each map task keeps only its best k before the final rank
    top = top_per_group(scored, "_all", [F.col(score_as).desc(), F.col(id_col).asc()], k, rank_as)
    return top.select(F.col(rank_as).cast("int"), id_col, score_as)


# ----------------------------------------------------------------------------- index style


def request_index(df: DataFrame, id_col: str, text_col: str, requests: DataFrame,
                  max_vocabulary_rows: int = 1_000_000) -> tuple[DataFrame, DataFrame]:
    """Postings restricted to the terms a batch of requests can use, and full document lengths.

    Tokens are kept when they equal a request token or start with a request prefix (a semi-join
    with the requests' small vocabulary), so only those occurrences are shuffled and grouped.
    Document lengths and counts still cover every token, so ranking statistics are exact.
    """
    req = parse_requests(requests)
    exact = req.where(~F.col("prefix")).select(F.col("token").alias("_k"))
    prefixes = req.where(F.col("prefix")).select(F.col("token"))
    lengths = sorted(r[0] for r in prefixes.select(F.length("token")).distinct().collect() if r[0])
    keys = exact.unionByName(prefixes.select(F.col("token").alias("_k"))).distinct()
    toks = tokenize(df, id_col, text_col)
    heads = [F.col("term")] + [F.when(F.length("term") >= n, F.substring("term", 1, n)) for n in lengths]
    keyed = toks.select("*", F.explode(F.array_distinct(F.array(*heads))).alias("_k")).where(F.col("_k").isNotNull())
    kept = keyed.join(broadcast_if_small(keys, max_vocabulary_rows), "_k", "left_semi")
    # a token matching both a term and a prefix arrives twice: positions are a set
    postings = kept.groupBy("term", id_col).agg(F.sort_array(F.collect_set(F.col("pos").cast("int"))).alias("positions")).select(
        "term", id_col, F.size("positions").cast("bigint").alias("tf"), "positions"
    )
    doc_lengths = df.select(F.col(id_col), F.size(tokens(text_col)).cast("bigint").alias("dl")).where(F.col("dl") > 0)
    return postings, doc_lengths



def parse_requests(requests: DataFrame) -> DataFrame:
    """Tokenise stored requests: (query_id, target, mode, k, qpos, token, prefix)."""
    toks = F.regexp_extract_all(F.lower(F.col("query_text")), F.lit(QUERY_TOKEN_PATTERN), 0)
    exploded = requests.select("query_id", "target", "mode", "k", F.posexplode(F.coalesce(toks, F.array())).alias("qpos", "raw"))
    is_prefix = (F.col("mode") == "terms") & F.col("raw").endswith("*")
    return exploded.select(
        "query_id", "target", "mode", "k", F.col("qpos").cast("int").alias("qpos"),
        F.regexp_replace("raw", r"\*$", "").alias("token"), is_prefix.alias("prefix"),
    )


def _prefix_matches(vocabulary: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Pairs (token, term) where term starts with the prefix token, found by an equi-join.

    The distinct prefix lengths (a handful of small integers) are read back, and each vocabulary
    term is expanded to its leading characters at just those lengths.
    """
    lengths = sorted(r[0] for r in prefixes.select(F.length("token")).distinct().collect() if r[0])
    if not lengths:
        return vocabulary.select("term", F.col("term").alias("token")).where(F.lit(False))
    heads = F.array(*[F.when(F.length("term") >= n, F.substring("term", 1, n)) for n in lengths])
    expanded = vocabulary.select("term", F.explode(heads).alias("token")).where(F.col("token").isNotNull())
    return expanded.join(prefixes.select("token").distinct(), "token", "inner")


def run_search_requests(requests: DataFrame, postings: DataFrame, lengths: DataFrame, id_col: str,
                        max_request_rows: int = 100_000) -> DataFrame:
    """Answer term, phrase and ranked requests of one corpus against its index.

    Returns (query_id, doc_id, rank, score); rank and score are set for ranked requests only.
    """
    req = parse_requests(requests)
    small = req.limit(max_request_rows + 1).count() <= max_request_rows

    def side(df: DataFrame) -> DataFrame:
        """A side derived from the requests: broadcast when the requests are proven small."""
        return F.broadcast(df) if small else df

    post = postings.select("term", F.col(id_col).alias("doc_id"), "tf", "positions")

    # terms: every distinct query token, a prefix matching through the vocabulary
    terms_req = req.where(F.col("mode") == "terms").select("query_id", "token", "prefix").distinct()
    needed = terms_req.groupBy("query_id").agg(F.count(F.lit(1)).alias("_need"))
    exact = side(terms_req.where(~F.col("prefix"))).join(post, F.col("token") == F.col("term"))
    vocabulary = postings.select("term").distinct()
    pref = terms_req.where(F.col("prefix"))
    pref_terms = _prefix_matches(vocabulary, pref.select("token"))
    by_prefix = side(pref.join(pref_terms, "token")).join(post, "term")
    hits = exact.select("query_id", "token", "prefix", "doc_id").unionByName(by_prefix.select("query_id", "token", "prefix", "doc_id"))
    term_found = (
        hits.distinct().groupBy("query_id", "doc_id").agg(F.count(F.lit(1)).alias("_have"))
        .join(needed, "query_id").where(F.col("_have") == F.col("_need"))
        .select("query_id", "doc_id", F.lit(None).cast("int").alias("rank"), F.lit(None).cast("double").alias("score"))
    )

    # phrase: tokens at consecutive positions, aligned on (doc, start position)
    ph = req.where(F.col("mode") == "phrase")
    ph_need = ph.groupBy("query_id").agg(F.count(F.lit(1)).alias("_need"))
    occ = side(ph).join(post, F.col("token") == F.col("term")).select(
        "query_id", "doc_id", "qpos", F.explode("positions").alias("pos")
    )
    starts = occ.groupBy("query_id", "doc_id", (F.col("pos") - F.col("qpos")).alias("start")).agg(
        F.count(F.lit(1)).alias("_have")
    )
    phrase_found = (
        starts.join(ph_need, "query_id").where(F.col("_have") == F.col("_need"))
        .select("query_id", "doc_id").distinct()
        .select("query_id", "doc_id", F.lit(None).cast("int").alias("rank"), F.lit(None).cast("double").alias("score"))
    )

    # ranked: BM25 over distinct query terms
    rk = req.where(F.col("mode") == "ranked").select("query_id", "k", "token").distinct()
    stats = lengths.agg(F.count(F.lit(1)).alias("n"), F.avg("dl").alias("avgdl")).first()
    n_docs, avgdl = stats["n"], stats["avgdl"] or 1.0
    qterms = rk.select("token").distinct()
    dfs = side(qterms).join(post, F.col("token") == F.col("term")).groupBy("token").agg(F.count(F.lit(1)).alias("_df"))
    idf = dfs.select(
        "token", F.lit(avgdl).alias("_avgdl"),
        F.log(1.0 + (F.lit(n_docs) - F.col("_df") + 0.5) / (F.col("_df") + 0.5)).alias("_idf"),
    )
    lens = lengths.select(F.col(id_col).alias("doc_id"), "dl")
    contrib = (
        side(rk.join(idf, "token"))
        .join(post, F.col("token") == F.col("term"))
        .join(lens, "doc_id")
        .select(
            "query_id", "k", "doc_id",
            (F.col("_idf") * F.col("tf") * F.lit(BM25_K1 + 1)
             / (F.col("tf") + F.lit(BM25_K1) * (F.lit(1 - BM25_B) + F.lit(BM25_B) * F.col("dl") / F.col("_avgdl")))).alias("_s"),
        )
    )
    scores = contrib.groupBy("query_id", "k", "doc_id").agg(F.round(F.sum("_s"), 6).alias("score")).where(F.col("score") > 0)
    ranked = top_per_group(scores, "query_id", [F.col("score").desc(), F.col("doc_id").asc()], "k").select(
        "query_id", "doc_id", F.col("rank").cast("int"), "score"
    )
    return term_found.unionByName(phrase_found).unionByName(ranked)
