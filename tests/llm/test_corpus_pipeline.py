"""The whole pipeline over the smallest tables and over none."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_until_the_last(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == columns
        docs = docs.checkpoint()
        assert docs.count() > 0
    coded = corpus_pipeline.encode(spark, docs, sf0001)
    assert coded.where("NOT intact").isEmpty()
    assert coded.count() == docs.count()


def test_no_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf0001)
    assert docs.collect() == []


def test_rows_with_null_or_repeated_ids_are_judged_one_by_one(spark, tmp_out):
    # Made-up texts; "vileword" stands for toxic language.
    clean = [(i, f"calm words about garden number {i} and its many trees and flowers") for i in range(40)]
    toxic = [(100 + i, f"vileword nastyterm shouted at person {i} again") for i in range(20)]
    labels = [(i, 0) for i, _ in clean] + [(i, 1) for i, _ in toxic]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_out}/labels.parquet")
    odd = [(None, "vileword nastyterm shouted at nobody"), (500, "vileword nastyterm shouted at all"), (500, "calm words about a lake")]
    docs = spark.createDataFrame(clean + toxic + odd, "doc_id long, text string")
    left = [tuple(r) for r in corpus_pipeline.drop_toxic(spark, docs, tmp_out).collect()]
    assert sorted(left) == sorted([*clean, odd[2]])


def test_near_copies_with_null_or_equal_ids_go(spark, tmp_out):
    text = " ".join(f"word{i}" for i in range(100))
    other = " ".join(f"other{i}" for i in range(100))
    rows = [(None, text), (7, text + " a"), (7, text + " b"), (9, text + " c"), (None, other), (None, other + " a"), (7, "something else")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, tmp_out).collect()]
    assert len(left) == 3
    assert (7, "something else") in left
    assert sum(i == 7 and t.startswith(text) for i, t in left) == 1
    assert sum(i is None and t.startswith(other) for i, t in left) == 1


def test_columns_with_clashing_names_stay(spark, tmp_out):
    spark.createDataFrame([(0, 0), (1, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_out}/labels.parquet")
    docs = spark.createDataFrame([(i, f"text number {i}", "mine", "src", i, "own", "score") for i in range(4)], "doc_id long, text string, row_key string, source string, size long, coded string, id string")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, tmp_out)
    assert {(r.row_key, r.coded, r.id) for r in docs.collect()} == {("mine", "own", "score")}
    assert corpus_pipeline.encode(spark, docs, tmp_out).columns == ["doc_id", "row_key", "source", "size", "coded", "id", "token_ids", "intact"]
