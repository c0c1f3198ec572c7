"""Collocations against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from fleetlens.llm import collocations, jobs


def _expected(rows, least=30, longest=4, most=2_000):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    frequent = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    inside = Counter()
    for (lang, words), a in frequent.items():
        for part in {words[i:j] for i in range(len(words)) for j in range(i + 2, len(words) + 1)} - {words}:
            inside[lang, part] = max(inside[lang, part], a)
    found = []
    for (lang, words), a in frequent.items():
        if 100 * inside[lang, words] >= 80 * a:
            continue
        cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        found.append((lang, -score, -a, " ".join(words).encode(), l, r))
    out, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(found):
        rank[lang] += 1
        if rank[lang] <= most:
            out.append((lang, rank[lang], phrase.decode(), -a, l, r, totals[lang], -score))
    return out


def _texts(seed, n):
    pick = random.Random(seed)
    words = ["New", "york", "YORK", "city", "hall", "é", "É", "𝒳", "a", "b", "it's", " "]
    return [
        (pick.choice(["en", "en", "de", None, "und"]), "".join(pick.choice(words) + pick.choice([" ", " ", " ", "\t ", ". ", "\n", ","]) for _ in range(pick.randrange(40))))
        for _ in range(n)
    ]


ODD = [("en", None), (None, ""), ("en", " \t . ,, \n"), ("en", "lone"), ("xx", "ho ho " * 5_000), ("en", "new york city hall. " * 50)]


@pytest.mark.parametrize("most", [2_000, 5])
def test_same_phrases_as_plain_counting(spark, most):
    rows = _texts(1, 3_000) + ODD + ODD
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, n int, phrase string").repartition(5)
    expected = _expected(rows, most=most)
    assert len(expected) > (100 if most > 5 else 10)
    assert sorted(map(tuple, collocations.collocations(docs, most=most).collect())) == sorted(expected)


def test_joins_by_shuffle_find_the_same(spark, monkeypatch):
    monkeypatch.setattr(collocations, "MOST_BROADCAST", 0)
    rows = _texts(2, 300) + ODD
    found = collocations.collocations(spark.createDataFrame(rows, "lang string, text string"), least=20)
    assert sorted(map(tuple, found.collect())) == sorted(_expected(rows, least=20))


def test_job_over_the_table(spark, tmp_path):
    spark.createDataFrame(_texts(3, 400), "lang string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.document_collocations(spark, str(tmp_path))
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {t for c, t in found.dtypes if c not in ("lang", "phrase")} == {"bigint"}
    assert sorted(map(tuple, found.collect())) == sorted(_expected(_texts(3, 400)))


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
