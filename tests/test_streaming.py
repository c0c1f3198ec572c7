"""Streaming jobs: results equal a batch run, whatever the micro-batches and across a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fleetlens.functions.numeric import exact_sum
from fleetlens.operators.versions import current_snapshot, upsert_latest
from fleetlens.plans.fleet import current_trip_frame
from fleetlens.sources.tables import read_table
from fleetlens.streaming import jobs
from tests.helpers import as_sorted_rows


def land(spark, src_dir, dst_dir, table, time_col, pieces, upto, start=0):
    """Copy arrival slices ``start``..``upto``-1 of a table into one flat folder of files."""
    df = read_table(spark, src_dir, table).withColumn("_t", F.col(time_col).cast("timestamp").cast("long"))
    lo, hi = df.agg(F.min("_t"), F.max("_t")).first()
    step = (hi - lo) // pieces + 1
    for i in range(start, upto):
        part = df.where((F.col("_t") >= lo + i * step) & (F.col("_t") < lo + (i + 1) * step)).drop("_t")
        part.coalesce(1).write.mode("append").parquet(os.path.join(dst_dir, f"{table}.parquet"))


def test_hours_per_vehicle_survives_restart(spark, sf0001, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    land(spark, sf0001, data, "trip_docs", "loaded_at", 4, 2)
    jobs.streaming_hours_per_vehicle(spark, data, out, max_files_per_trigger=1)
    land(spark, sf0001, data, "trip_docs", "loaded_at", 4, 4, start=2)  # the rest arrives after a stop
    got = jobs.streaming_hours_per_vehicle(spark, data, out, max_files_per_trigger=1)

    cur = current_trip_frame(spark, sf0001, ["vehicle_id", "duration"]).where(F.col("vehicle_id").isNotNull())
    expect = cur.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("trips"), exact_sum("duration").alias("hours"))
    assert as_sorted_rows(got.collect()) == as_sorted_rows(expect.collect())
    counted = current_snapshot(spark, f"{out}/counted_trips")  # one version of each trip, not a Python state for each
    assert counted.count() == read_table(spark, sf0001, "trip_docs").select("id").distinct().count()


def test_trips_per_day_any_batches(spark, sf0001, tmp_path):
    data = str(tmp_path / "data")
    land(spark, sf0001, data, "trip_docs", "loaded_at", 5, 5)
    one = jobs.streaming_trips_per_day(spark, sf0001, str(tmp_path / "a"))
    many = jobs.streaming_trips_per_day(spark, data, str(tmp_path / "b"), max_files_per_trigger=1)
    assert as_sorted_rows(one.collect()) == as_sorted_rows(many.collect())
    late = spark.read.parquet(str(tmp_path / "b" / "late_rows"))
    assert late.count() == sum(r.late_rows for r in many.collect())


def test_ingest_monitor_counts_every_line(spark, sf0001, tmp_path):
    got = jobs.ingest_monitor_hourly(spark, sf0001, str(tmp_path / "m"))
    lines = read_table(spark, sf0001, "fleet_doc_lines")
    assert got.agg(F.sum("lines")).first()[0] == lines.count()
    assert got.select("file", "window_start").distinct().count() == got.count()
    assert got.where(F.col("accepted") + F.col("rejected") != F.col("lines")).count() == 0


def test_ingest_monitor_in_any_order_and_after_restarts(spark, sf0001, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    land(spark, sf0001, data, "fleet_doc_lines", "received_at", 3, 3, start=1)
    jobs.ingest_monitor_hourly(spark, data, out, max_files_per_trigger=1)
    land(spark, sf0001, data, "fleet_doc_lines", "received_at", 3, 1)  # the oldest lines land last
    jobs.ingest_monitor_hourly(spark, data, out)
    got = jobs.ingest_monitor_hourly(spark, data, out)  # a restart with nothing new
    expect = jobs.ingest_monitor_hourly(spark, sf0001, str(tmp_path / "whole"))
    assert as_sorted_rows(got.collect()) == as_sorted_rows(expect.collect())


def test_search_alerts_in_any_batches_and_written_once(spark, sf0001, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    read_table(spark, sf0001, "search_queries").write.parquet(os.path.join(data, "search_queries.parquet"))
    for table in ("vehicle_docs", "trip_docs"):
        land(spark, sf0001, data, table, "loaded_at", 3, 2)
    before = jobs.stream_search_alerts(spark, data, out, max_files_per_trigger=1).count()
    for table in ("vehicle_docs", "trip_docs"):
        land(spark, sf0001, data, table, "loaded_at", 3, 3, start=2)  # the rest arrives after a stop
    got = jobs.stream_search_alerts(spark, data, out).collect()
    again = jobs.stream_search_alerts(spark, data, out).collect()  # a restart with nothing new
    whole = jobs.stream_search_alerts(spark, sf0001, str(tmp_path / "whole")).collect()
    assert as_sorted_rows(got) == as_sorted_rows(whole) == as_sorted_rows(again)
    assert 0 < before < len(got) and not all(r.active for r in got)
    alerts = spark.read.parquet(os.path.join(out, "alerts"))
    assert sorted((r.query_id, r.doc_id) for r in alerts.collect()) == sorted((r.query_id, r.doc_id) for r in got)


def test_complete_windows_are_written_once(spark, sf0001, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    land(spark, sf0001, data, "fleet_doc_lines", "received_at", 3, 3)
    got = jobs.ingest_monitor_hourly(spark, data, out, max_files_per_trigger=1)
    jobs.ingest_monitor_hourly(spark, data, out)
    last = got.agg(F.max("window_start")).first()[0]
    newest = spark.read.parquet(os.path.join(out, "complete_windows")).groupBy("slot").agg(F.max_by("lines", "batch").alias("lines"), F.count("*").alias("n"))
    expect = [(r.file, r.window_start, r.lines) for r in got.collect() if r.window_start < last]
    assert as_sorted_rows([(r.slot.file, r.slot.window_start, r.lines) for r in newest.collect()]) == as_sorted_rows(expect)


def test_large_vehicle_ids_stay_exact_beside_nulls(spark, tmp_path):
    large = (1 << 53) + 1
    rows = [(i, "drivers", "_doc", i, (vehicle, 1.5)) for i, vehicle in enumerate([large, None, large, large + 1])]
    docs = spark.createDataFrame(rows, "id long, index string, doc_type string, t int, body struct<vehicle_id: long, duration: double>")
    docs.withColumn("loaded_at", F.expr("timestamp_ntz'2025-01-01' + make_interval(0, 0, 0, 0, t)")).drop("t").coalesce(1).write.parquet(str(tmp_path / "trip_docs.parquet"))
    assert sorted(map(tuple, jobs.streaming_hours_per_vehicle(spark, str(tmp_path), str(tmp_path / "out")).collect())) == [(large, 2, 3.0), (large + 1, 1, 1.5)]


def test_a_half_written_snapshot_is_passed_over(spark, tmp_path):
    root, batch = str(tmp_path / "table"), lambda *rows: spark.createDataFrame(rows, "id long, at int")
    upsert_latest(batch((1, 1), (2, 1)), root, "id", ["at"])
    batch((9, 9)).write.parquet(f"{root}/version=2")
    os.remove(f"{root}/version=2/_SUCCESS")  # as if the write had been cut off
    assert sorted(map(tuple, upsert_latest(batch((2, 5)), root, "id", ["at"]).collect())) == [(1, 1), (2, 5)]
