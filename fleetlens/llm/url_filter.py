"""Allow or block URLs: hand-written rules first, then a classifier of the URL's characters.

The classifier is a logistic regression on hashed character n-grams of host and path, trained from a small table
of labelled URLs.  It sees no page content, so it can decide before anything is fetched.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.session import scratch_path

GRAM_LENGTHS = (3, 4, 5)
FEATURES = 1 << 16
# Labelled URLs that the classifier is fitted on at most; of a longer table, those with the smallest hashes.
MAX_LABELLED = 20_000


def host_of(url: str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(verdict, rule) of the longest of the (verdict, rule) pairs that fits, or null.

    A rule is a host and the start of a path, such as ``example.org/en/``.  It also fits the host's subdomains.
    """
    found = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _grams(text: str, kind: str) -> Column:
    """Character n-grams of a column, marked with ``kind``; ``^`` and ``$`` stand for its ends."""
    framed = F.concat(F.lit("^"), F.col(text), F.lit("$"))
    by_length = [
        F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(framed) - n + 1, F.lit(1))),
            lambda i, n=n: F.concat(F.lit(f"{kind}:"), F.substring(framed, i, F.lit(n))),
        )
        for n in GRAM_LENGTHS
    ]
    return F.concat(*by_length)


def _features(urls: DataFrame) -> DataFrame:
    grams = urls.withColumn("grams", F.concat(_grams("host", "host"), _grams("path", "path")))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(grams).drop("grams")


def judge_urls(
    pages: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str]] = (), id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """One row per row of ``pages``: its id, host, path, rule, verdict (allow or block) and score.

    ``labelled`` has the columns url and blocked (boolean).  A rule's verdict counts; where none fits, URLs with a
    score of 0.5 or more are blocked.  URLs that are null or lack ``://`` have an empty host and path.  Without
    labelled URLs the score is 0.  An empty table gives an empty result, repeated rows are judged each, and further columns are ignored.
    """
    parts = [host_of("url").alias("host"), path_of("url").alias("path")]
    known = labelled.where("url IS NOT NULL AND blocked IS NOT NULL").select(*parts, F.col("blocked").cast("double").alias("label"))
    known = known.orderBy(F.xxhash64("host", "path", "label")).limit(MAX_LABELLED)
    urls = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).select("id", *parts)
    found = [r.label for r in known.groupBy("label").count().collect()]
    if len(found) < 2:  # nothing to tell apart
        scored = urls.withColumn("score", F.lit(found[0] if found else 0.0))
    else:
        path = scratch_path(pages.sparkSession, "url-model")
        LogisticRegression(regParam=0.001, maxIter=50, featuresCol="features").fit(_features(known)).save(path)
        model = LogisticRegressionModel.load(path)  # without the training summary, which refers to the session and cannot be sent to tasks
        scored = model.transform(_features(urls)).withColumn("score", vector_to_array("probability")[1])
    ruled = scored.withColumn("ruled", matching_rule(F.col("host"), F.col("path"), rules))
    by_score = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return ruled.select(
        F.col("id").alias(id_col), "host", "path", F.col("ruled.rule").alias("rule"), F.coalesce("ruled.verdict", by_score).alias("verdict"), "score"
    )
