"""Search operators against plain-Python answers, including odd texts."""

from __future__ import annotations

import math

import regex
from fleetlens.operators.search import bm25_rank, build_text_index, match_terms, phrase_occurrences, run_search_requests
from fleetlens.plans.search import waybill_search_facets
from tests.helpers import optimized_plan

# Texts made up for the test: repeated words, punctuation only, empty, null, mixed case and ё.
TEXTS = [
    (1, "Пробка на МКАД, пробка на мкад!"),
    (2, "пробка   на\tМКАД"),
    (3, "без происшествий"),
    (4, "..."),
    (5, ""),
    (6, None),
    (7, "a a a b a a"),
    (8, "Ёлки и елки, ёлка"),
    (9, "двигатель двигателя ДВИГАТЕЛЬ вибрация"),
]


def toks(text):
    return regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())


def frame(spark):
    return spark.createDataFrame(TEXTS, "id long, text string")


def test_phrases_and_terms(spark):
    df = frame(spark)
    for phrase in ["пробка на мкад", "a a", "ёлки", "двигатель"]:
        words = phrase.split()
        got = {r.id: r.n for r in df.select("id", phrase_occurrences("text", phrase).alias("n")).collect()}
        for i, text in TEXTS:
            t = toks(text)
            expect = sum(1 for s in range(len(t) - len(words) + 1) if t[s:s + len(words)] == words)
            assert got[i] == expect, (phrase, text)
    got = sorted(r.id for r in df.where(match_terms("text", all_of=["двигател*"], none_of=["вибрац*"])).collect())
    assert got == []
    got = sorted(r.id for r in df.where(match_terms("text", any_of=["елки", "b"])).collect())
    assert got == [7, 8]


def test_bm25_matches_formula(spark):
    df = frame(spark)
    query = "пробка мкад a"
    docs = {i: toks(t) for i, t in TEXTS if toks(t)}
    n, avgdl = len(docs), sum(len(t) for t in docs.values()) / len(docs)
    scores = {}
    for i, t in docs.items():
        s = 0.0
        for term in set(toks(query)):
            tf = t.count(term)
            if tf:
                df_t = sum(1 for d in docs.values() if term in d)
                idf = math.log(1 + (n - df_t + 0.5) / (df_t + 0.5))
                s += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(t) / avgdl))
        if round(s, 6) > 0:
            scores[i] = round(s, 6)
    expect = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
    got = [(r["id"], r["score"]) for r in bm25_rank(df, "id", "text", query, 3).collect()]
    assert got == expect


def test_index_positions_and_lengths(spark):
    postings, lengths = build_text_index(frame(spark), "id", "text")
    rows = {(r.term, r.id): (r.tf, list(r.positions)) for r in postings.collect()}
    assert rows[("a", 7)] == (5, [0, 1, 2, 4, 5])
    assert rows[("пробка", 1)] == (2, [0, 3])
    assert {r.id: r.dl for r in lengths.collect()} == {i: len(toks(t)) for i, t in TEXTS if toks(t)}


def test_stored_requests_agree_with_scans(spark):
    df = frame(spark)
    postings, lengths = build_text_index(df, "id", "text")
    requests = spark.createDataFrame(
        [(1, "x", "terms", "двигател* вибрация", None), (2, "x", "phrase", "a a", None), (3, "x", "ranked", "пробка мкад a", 3),
         (4, "x", "terms", "", None), (5, "x", "phrase", "мкад пробка", None), (6, "x", "terms", "елки ёлки", None)],
        "query_id long, target string, mode string, query_text string, k int",
    )
    got = {}
    for r in run_search_requests(requests, postings, lengths, "id").collect():
        got.setdefault(r.query_id, []).append((r.doc_id, r.rank, r.score))
    assert sorted(got[1]) == [(9, None, None)]
    assert sorted(got[2]) == [(7, None, None)]
    assert 4 not in got  # a query without tokens finds nothing
    assert sorted(got[5]) == [(1, None, None)]  # "…МКАД, пробка…": punctuation between words does not matter
    assert sorted(got[6]) == [(8, None, None)]
    ranked = [(d, s) for d, _, s in sorted(got[3], key=lambda x: x[1])]
    assert ranked == [(r["id"], r["score"]) for r in bm25_rank(df, "id", "text", "пробка мкад a", 3).collect()]


def test_request_index_gives_the_same_answers(spark):
    from fleetlens.operators.search import request_index

    df = frame(spark)
    requests = spark.createDataFrame(
        [(1, "x", "terms", "двигател* вибрация", None), (2, "x", "phrase", "a a", None), (3, "x", "ranked", "пробка мкад a", 3),
         (4, "x", "terms", "пробк* на", None), (5, "x", "ranked", "ёлки елки", 2)],
        "query_id long, target string, mode string, query_text string, k int",
    )
    full = run_search_requests(requests, *build_text_index(df, "id", "text"), "id")
    restricted = run_search_requests(requests, *request_index(df, "id", "text", requests), "id")
    assert sorted(full.collect()) == sorted(restricted.collect())


def test_facets_read_the_city_of_a_trip_and_not_of_every_hit(spark, sf0001):
    plan = optimized_plan(waybill_search_facets(spark, sf0001))
    assert "маршрут" in plan and "маршрут" not in plan[: plan.index("Join Inner")]
