"""URL parts, rules and the classifier, on made-up addresses."""

from __future__ import annotations

from pyspark.sql import Observation
from pyspark.sql import functions as F

from fleetlens.llm import url_filter

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("allow", "example.org/es/good")]


def labelled(spark):
    bad = [(f"http://{a}-{b}.example.com/{i}", True) for i in range(9) for a in ("casino", "bets") for b in ("win", "free")]
    good = [(f"https://{a}{b}.example.com/{i}", False) for i in range(9) for a in ("river", "garden") for b in ("club", "news")]
    return spark.createDataFrame(bad + good + [(None, True), ("http://x.example", None)], "url string, blocked boolean")


def test_verdicts(spark):
    want = {
        "HTTP://WWW.Example.ORG/es/x?q=/en": ("www.example.org", "/es/x", "example.org/es/", "block"),
        "https://example.org/es/good/1": ("example.org", "/es/good/1", "example.org/es/good", "allow"),
        "https://badexample.org/es/#a": ("badexample.org", "/es/", "org/", "allow"),
        "http://casino-free.example.com/77": ("casino-free.example.com", "/77", None, "block"),
        "http://rivernews.example.com?a=b://c/d": ("rivernews.example.com", "", None, "allow"),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
        "": ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(want)], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, labelled(spark), RULES).collect()}
    for i, (host, path, rule, verdict) in enumerate(want.values()):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict in ({verdict} if verdict else {"allow", "block"})


def test_without_labels_only_rules_block(spark):
    pages = spark.createDataFrame([(1, "http://casino.example.com/"), (2, "http://example.org/es/")], "page_id long, url string")
    got = url_filter.judge_urls(pages, labelled(spark).where("false"), RULES)
    assert {r.page_id: r.verdict for r in got.collect()} == {1: "allow", 2: "block"}
    assert url_filter.judge_urls(pages.where("false"), labelled(spark), RULES).collect() == []


def test_runs_after_an_observed_write(spark, tmp_path):
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).write.parquet(str(tmp_path / "numbers"))
    assert seen.get["n"] == 3
    urls = ["http://casino-free.example.com/77"] * 2 + ["http://rivernews.example.com/" + "x" * 50_000]
    pages = spark.createDataFrame([(1, u) for u in urls], "page_id long, url string")
    found = url_filter.judge_urls(pages, labelled(spark)).collect()
    assert sorted(r.verdict for r in found if len(r.path) < 10) == ["block"] * 2 and len(found) == 3
