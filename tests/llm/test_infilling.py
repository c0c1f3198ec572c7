"""Fill-in-the-middle examples against a plain Python version, and the compressed boundary set against a list."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from fleetlens.llm import infilling, jobs


@pytest.mark.parametrize(
    "offsets",
    [
        [0],
        [0, 5, 6, 7, 65_535, 65_536, 200_000],
        list(range(0, 140_000)),  # runs
        list(range(0, 200_000, 3)),  # bitmaps
        sorted({int(x) for x in np.random.default_rng(1).integers(0, 400_000, 60_000)}),
    ],
)
def test_boundary_set_selects_like_a_list(offsets):
    found = infilling.BoundarySet(np.array(offsets, np.int64))
    assert len(found) == len(offsets)
    places = range(len(offsets)) if len(offsets) < 100 else [0, 1, 63, 64, 65, len(offsets) // 2, len(offsets) - 1, *range(1_000, len(offsets), 7_919)]
    assert [found.select(i) for i in places] == [offsets[i] for i in places]
    with pytest.raises(IndexError):
        found.select(len(offsets))


def test_each_kind_of_container_is_used():
    kinds = [type(infilling.boundaries(t).containers[0]) for t in ("a\nbb\nccc", "\n" * 9_000, "a\n" * 20_000)]
    assert kinds == [infilling.ArrayContainer, infilling.RunContainer, infilling.BitmapContainer]


def _expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        form, output, lengths = "plain", text, (None, None)
    else:
        form, lengths = ("spm" if h[3] % 100 < 50 else "psm"), (len(prefix), len(middle))
        output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), form, *lengths, hashlib.sha256(output.encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()


TEXTS = [
    None, "", "one line", "a\nb\nc\n", "\n\n\n", "é\n😀 two\r\nthree", "has <P> inside\nand more", "ends with <\nS>\n<", "same\ntext\n", "same\ntext\n",
    "line\n" * 30_000, "\n".join("x" * (i % 7) for i in range(500)),
]


def test_examples_match_plain_python(spark, tmp_path):
    rows = [(i, t, "clash", 1) for i, t in enumerate(TEXTS)] + [(None, "no\nid", "x", 2), (3, "a\nrepeated\nid", "x", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.document_infilling(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted((_expected(i, t) for i, t, *_ in rows), key=repr)


def test_only_the_wanted_share_is_cut(spark):
    docs = spark.range(2_000).selectExpr("id AS doc_id", "'a\\nb\\nc' AS text")
    forms = {r.form: r.n for r in infilling.infilling_examples(docs, percent=40, suffix_first_percent=25).groupBy("form").agg({"*": "count"}).toDF("form", "n").collect()}
    assert abs(forms["plain"] - 1_200) < 100 and abs(forms["spm"] - 200) < 60


def test_empty_table(spark):
    assert infilling.infilling_examples(spark.createDataFrame([], "doc_id long, text string")).collect() == []
