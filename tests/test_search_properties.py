"""Property check: scan-style term and phrase search agree with plain Python on random texts."""

from __future__ import annotations

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetlens.operators.search import match_terms, phrase_occurrences

WORDS = ["пробка", "на", "мкад", "МКАД", "ёлка", "елка", "a", "b", "10", "x1"]
SEPARATORS = [" ", "  ", ", ", ".", "\t", "-", "→", "!?", ""]

texts = st.lists(
    st.lists(st.tuples(st.sampled_from(WORDS), st.sampled_from(SEPARATORS)), min_size=0, max_size=12).map(
        lambda parts: "".join(w + s for w, s in parts)
    ),
    min_size=1, max_size=25,
)


def toks(text):
    return regex.findall(r"[\p{L}\p{N}]+", text.lower())


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts)
def test_scan_search_matches_python(spark, batch):
    df = spark.createDataFrame(list(enumerate(batch)), "id long, text string")
    rows = df.select(
        "id", phrase_occurrences("text", "пробка на мкад").alias("p"), phrase_occurrences("text", "a a").alias("aa"),
        match_terms("text", all_of=["ёлка"]).alias("t"), match_terms("text", all_of=["x*"]).alias("x"),
    ).collect()
    for r in rows:
        t = toks(batch[r.id])
        assert r.p == sum(1 for i in range(len(t) - 2) if t[i:i + 3] == ["пробка", "на", "мкад"])
        assert r.aa == sum(1 for i in range(len(t) - 1) if t[i:i + 2] == ["a", "a"])
        assert r.t == ("ёлка" in t)
        assert r.x == any(w.startswith("x") for w in t)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts)
def test_index_requests_match_scans(spark, batch):
    from fleetlens.operators.search import bm25_rank, request_index, run_search_requests

    df = spark.createDataFrame(list(enumerate(batch)), "id long, text string")
    requests = spark.createDataFrame(
        [(1, "t", "terms", "пробка x*", None), (2, "t", "phrase", "на МКАД", None), (3, "t", "ranked", "мкад ёлка 10", 4)],
        "query_id long, target string, mode string, query_text string, k int",
    )
    found = {}
    for r in run_search_requests(requests, *request_index(df, "id", "text", requests), "id").collect():
        found.setdefault(r.query_id, set()).add((r.doc_id, r.rank, r.score))
    terms = {(r.id, None, None) for r in df.where(match_terms("text", all_of=["пробка", "x*"])).collect()}
    phrase = {(r.id, None, None) for r in df.where(phrase_occurrences("text", "на мкад") > 0).collect()}
    ranked = {(r["id"], r["rank"], r["score"]) for r in bm25_rank(df, "id", "text", "мкад ёлка 10", 4).collect()}
    assert found.get(1, set()) == terms
    assert found.get(2, set()) == phrase
    assert found.get(3, set()) == ranked
