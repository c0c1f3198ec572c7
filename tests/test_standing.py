"""Filed requests against documents: what matches, and how often a text is read for it."""

from __future__ import annotations

import pytest

from fleetlens.operators import standing
from fleetlens.operators.standing import file_requests, matching_requests
from tests.helpers import optimized_plan

REQUESTS = [(1, "a", "terms", "Red fo*"), (2, "a", "phrase", "red, fox"), (3, "a", "ranked", "fox owl"), (4, "b", "terms", "fox"), (5, "a", "ranked", "  ")]
DOCS = [(1, "a", "The RED-fox and the owl"), (2, "a", "fox; red food"), (3, "b", "fox"), (4, "a", None), (5, "a", "..."), (6, "a", "redfox")]
FOUND = [(1, 1), (1, 2), (2, 1), (3, 1), (3, 1), (3, 2), (4, 3)]


def _match(spark):
    filed = file_requests(spark.createDataFrame(REQUESTS, "query_id int, target string, mode string, query_text string"))
    return matching_requests(spark.createDataFrame(DOCS, "doc_id int, target string, text string"), "text", filed)


@pytest.mark.parametrize("few", [1_000, 1])
def test_matches_do_not_depend_on_the_number_of_filed_words(spark, monkeypatch, few):
    monkeypatch.setattr(standing, "FEW_WORDS", few)
    assert sorted((r.query_id, r.doc_id) for r in _match(spark).collect()) == FOUND


def test_a_text_is_read_once_before_its_words_become_rows(spark):
    plan = optimized_plan(_match(spark))
    assert plan.count("(lower(text#") == 1
    assert plan.index("(lower(text#") > plan.index("Generate explode(_keys")
