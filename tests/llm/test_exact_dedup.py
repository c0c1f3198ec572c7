"""Exact duplicates against a plain Python grouping, on made-up rows."""

from __future__ import annotations

import hashlib
import re

import pytest

from fleetlens.llm import exact_dedup

SCHEMA = "doc_id long, text string, digest string, place int"


def rows():
    texts = ["a  b", "a b", "a\t\nb", " a b", None, "", "x" * 200_000, "x" * 200_000, "a b", "once"]
    out = [(i, t, "clash", None) for i, t in enumerate(texts)]
    out += [(100 + i, "very frequent text", None, i) for i in range(400)]
    return out + [(None, "a b", None, 1), (9, "once", None, 1), (None, None, None, None)]


def norm(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(5)


def test_each_group_keeps_the_smallest_id(docs):
    groups = {}
    for i, text, *_ in rows():
        groups.setdefault(norm(text), []).append(i)
    got = exact_dedup.mark_copies(docs).collect()
    assert len(got) == len(rows())
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in got:
        ids = by_digest[r.text_sha256]
        assert r.group_size == len(ids)
        assert r.keep_id == min(i for i in ids if i is not None)
        assert not r.kept or r.doc_id == r.keep_id
    assert sum(r.kept for r in got) == len(groups)


def test_drop_copies_returns_whole_rows(docs):
    got = exact_dedup.drop_copies(docs)
    assert got.schema == docs.schema
    assert sorted(norm(r.text) for r in got.collect()) == sorted({norm(t) for _, t, *_ in rows()})


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.mark_copies(empty).collect() == []
    assert exact_dedup.drop_copies(empty).collect() == []
