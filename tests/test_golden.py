"""Hand-computed answers on the four-vehicle, four-trip fixture."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.search import bm25_rank, build_text_index, match_terms, phrase_occurrences
from fleetlens.plans import documents, graph, reports, search
from fleetlens.plans.fleet import current_vehicle_frame
from tests.fleet_fixture import write_fleet


@pytest.fixture(scope="module")
def fleet(spark, tmp_path_factory):
    return write_fleet(spark, str(tmp_path_factory.mktemp("fleet")))


def test_token_counts(spark, fleet):
    _, lengths = build_text_index(current_vehicle_frame(spark, fleet, ["inspection_report"]), "vehicle_id", "inspection_report")
    assert sorted((r.vehicle_id, r.dl) for r in lengths.collect()) == [(1, 16), (2, 17), (3, 20), (4, 17)]


def test_term_prefix_and_phrase(spark, fleet):
    v = current_vehicle_frame(spark, fleet, ["inspection_report"])
    def ids(cond):
        return sorted(r.vehicle_id for r in v.where(cond).collect())

    assert ids(match_terms("inspection_report", all_of=["двигатель"])) == [2]
    assert ids(match_terms("inspection_report", all_of=["двигател*"])) == [2, 3]
    assert ids(phrase_occurrences("inspection_report", "замена масла") > 0) == [1, 4]


def test_bm25_ranking(spark, fleet):
    v = current_vehicle_frame(spark, fleet, ["inspection_report"])
    got = [(r["vehicle_id"], r["score"]) for r in bm25_rank(v, "vehicle_id", "inspection_report", "требуется", 10).collect()]
    assert got == [(4, 0.494401), (1, 0.369636), (2, 0.360893)]


def test_trips_per_month_fills_gaps(spark, fleet):
    got = [(r.month, r.trips) for r in reports.trips_per_month(spark, fleet).orderBy("month").collect()]
    assert got == [(dt.date(2025, 9, 1), 2), (dt.date(2025, 10, 1), 0), (dt.date(2025, 11, 1), 1), (dt.date(2025, 12, 1), 1)]


def test_vehicle_in_degrees(spark, fleet):
    rows = {r.vertex: r.in_degree for r in graph.vehicle_degrees(spark, fleet).collect()}
    assert [rows[f"vehicle:{i}"] for i in range(1, 5)] == [2, 1, 1, 0]


def test_component_sizes(spark, fleet):
    comps = graph.driver_vehicle_components(spark, fleet).groupBy("component").count().collect()
    assert sorted((r["count"] for r in comps), reverse=True) == [3, 2, 2, 1]


def test_extraction(spark, fleet):
    w = {r.trip_id: r.weight_kg for r in documents.extract_waybill_fields(spark, fleet).collect()}
    assert [w[i] for i in range(1, 5)] == [1200, 5000, 200, 750]
    d = {r.vehicle_id: r.inspection_date for r in documents.extract_inspection_fields(spark, fleet).collect()}
    assert [d[i] for i in range(1, 5)] == [dt.date(2025, 3, 27), dt.date(2024, 3, 7), dt.date(2026, 12, 1), dt.date(2024, 1, 28)]


def test_overdue_and_idle(spark, fleet):
    assert sorted(r.vehicle_id for r in reports.overdue_service_report(spark, fleet).collect()) == [2, 4]
    audit = reports.vehicle_trip_link_audit(spark, fleet)
    assert [r.id for r in audit.where(F.col("kind") == "idle").collect()] == [4]


def test_usage_and_minimum_slice(spark, fleet):
    usage = {r.vehicle_type: (r.vehicles, r.trips, round(r.hours, 6)) for r in reports.usage_by_vehicle_type(spark, fleet).collect()}
    assert usage == {"Тягач": (2, 3, 27.7), "Легковой": (1, 1, 0.3), "Самосвал": (1, 0, 0.0)}
    oil = {r.vehicle_type: (r.vehicles, r.trips, round(r.hours, 6)) for r in reports.oil_change_usage_by_type(spark, fleet).collect()}
    assert oil == {"Тягач": (1, 2, 23.5), "Самосвал": (1, 0, 0.0)}


def test_shared_vehicle_pairs(spark, fleet):
    from fleetlens.operators.graph import shared_neighbors
    from fleetlens.plans.fleet import current_trip_frame

    t = current_trip_frame(spark, fleet, ["driver_id", "vehicle_id"])
    pairs = shared_neighbors(t.select(F.col("driver_id").alias("src"), F.col("vehicle_id").alias("dst")), min_shared=1)
    assert [(r.a, r.b, r.shared) for r in pairs.collect()] == [(1, 2, 1)]


def test_phrase_search_job_counts_occurrences(spark, fleet):
    got = sorted((r.trip_id, r.occurrences) for r in search.search_waybills_phrase(spark, fleet).collect())
    assert got == [(2, 1), (4, 1)]
