"""Deliveries applied to a stored index: only changed documents get new entries."""

from __future__ import annotations

from fleetlens.operators.index_updates import apply_delivery, current_entries


def test_changed_resent_and_emptied_documents(spark, tmp_out):
    root = f"{tmp_out}/index"

    def deliver(rows, month):
        apply_delivery(spark.createDataFrame([("cars", *r) for r in rows], "index string, id long, text string"), root, month)
        return {(r.id, r.term): (r.tf, r.positions, str(r.changed_in)) for r in current_entries(spark, root).collect()}

    first = deliver([(1, "Oil change, oil"), (2, "brakes"), (3, None), (4, " ;")], "2025-07-01")
    assert first == {(1, "oil"): (2, [0, 2], "2025-07-01"), (1, "change"): (1, [1], "2025-07-01"), (2, "brakes"): (1, [0], "2025-07-01")}
    last = [(1, "OIL  change; oil"), (2, None), (3, "new")]
    second = deliver(last, "2025-08-01")
    assert second == {k: v for k, v in first.items() if k[0] == 1} | {(3, "new"): (1, [0], "2025-08-01")}
    assert deliver(last, "2025-09-01") == second
    assert spark.read.parquet(f"{root}/version=3").count() == 0
    assert deliver([(2, "brakes")], "2025-10-01")[2, "brakes"] == (1, [0], "2025-10-01")


def test_stored_entries_are_read_without_a_shuffle(spark, tmp_out):
    root = f"{tmp_out}/index"
    for text, month in (("oil", "2025-07-01"), ("brakes", "2025-08-01")):
        apply_delivery(spark.createDataFrame([("cars", 1, text)], "index string, id long, text string"), root, month)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        found = current_entries(spark, root)
        assert [r.term for r in found.collect()] == ["brakes"]
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
