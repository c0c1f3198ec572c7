"""Every named job of the library, by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetlens.plans import documents, generate, graph, ingest, reports, search, vectors
from fleetlens.streaming import jobs as streaming

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # current state and document analysis
    "current_vehicles": documents.current_vehicles,
    "current_trips": documents.current_trips,
    "duplicate_trip_documents": documents.duplicate_trip_documents,
    "late_trip_documents": documents.late_trip_documents,
    "trip_corrections": documents.trip_corrections,
    "vehicle_mileage_changes": documents.vehicle_mileage_changes,
    "extract_waybill_fields": documents.extract_waybill_fields,
    "extract_inspection_fields": documents.extract_inspection_fields,
    "invalid_vehicle_values": documents.invalid_vehicle_values,
    "invalid_trip_values": documents.invalid_trip_values,
    "duplicate_plates": documents.duplicate_plates,
    "driver_name_variants": documents.driver_name_variants,
    "trip_vehicle_state": documents.trip_vehicle_state,
    # reports and aggregations
    "oil_change_usage_by_type": reports.oil_change_usage_by_type,
    "usage_by_vehicle_type": reports.usage_by_vehicle_type,
    "medicine_trips_by_vehicle_type": reports.medicine_trips_by_vehicle_type,
    "overdue_vehicles_still_driven": reports.overdue_vehicles_still_driven,
    "monthly_type_report": reports.monthly_type_report,
    "jam_share_by_origin_city": reports.jam_share_by_origin_city,
    "vehicles_per_type": reports.vehicles_per_type,
    "fuel_mileage_stats_by_type": reports.fuel_mileage_stats_by_type,
    "mileage_histogram": reports.mileage_histogram,
    "trips_per_month": reports.trips_per_month,
    "service_year_type_top": reports.service_year_type_top,
    "remarks_per_month": reports.remarks_per_month,
    "approx_distinct_drivers_per_type": reports.approx_distinct_drivers_per_type,
    "approx_duration_quantiles": reports.approx_duration_quantiles,
    "overdue_service_report": reports.overdue_service_report,
    "vehicle_trip_link_audit": reports.vehicle_trip_link_audit,
    "longest_trips_per_vehicle": reports.longest_trips_per_vehicle,
    "cargo_weight_by_route": reports.cargo_weight_by_route,
    "driver_hours_per_month": reports.driver_hours_per_month,
    "orphan_trips_by_month": reports.orphan_trips_by_month,
    "weekly_vehicle_utilisation": reports.weekly_vehicle_utilisation,
    "driver_route_profile": reports.driver_route_profile,
    "vehicle_use_since_service": reports.vehicle_use_since_service,
    "corrected_trip_drift": reports.corrected_trip_drift,
    "service_interval_by_type": reports.service_interval_by_type,
    # full-text search
    "index_inspection_reports": search.index_inspection_reports,
    "index_waybills": search.index_waybills,
    "search_reports_terms": search.search_reports_terms,
    "search_reports_phrase": search.search_reports_phrase,
    "search_waybills_phrase": search.search_waybills_phrase,
    "rank_reports_bm25": search.rank_reports_bm25,
    "rank_waybills_bm25": search.rank_waybills_bm25,
    "documents_term_search": search.documents_term_search,
    "documents_phrase_search": search.documents_phrase_search,
    "documents_bm25_search": search.documents_bm25_search,
    "batch_search_queries": search.batch_search_queries,
    "waybill_search_facets": search.waybill_search_facets,
    "suggest_query_words": search.suggest_query_words,
    "update_search_index": search.update_search_index,
    # document ingest and export
    "load_vehicle_lines": ingest.load_vehicle_lines,
    "load_trip_lines": ingest.load_trip_lines,
    "rejected_doc_lines": ingest.rejected_doc_lines,
    "repair_rejected_lines": ingest.repair_rejected_lines,
    "upsert_vehicle_documents": ingest.upsert_vehicle_documents,
    "upsert_trip_documents": ingest.upsert_trip_documents,
    "export_vehicle_documents": ingest.export_vehicle_documents,
    "export_trip_documents": ingest.export_trip_documents,
    "fleet_round_trip_check": ingest.fleet_round_trip_check,
    "generate_vehicle_documents": generate.generate_vehicle_documents,
    "generate_trip_documents": generate.generate_trip_documents,
    "generate_recurring_driver_trips": generate.generate_recurring_driver_trips,
    # graphs
    "build_driver_vehicle_graph": graph.build_driver_vehicle_graph,
    "tipper_drivers_in_month": graph.tipper_drivers_in_month,
    "oil_change_drivers_december": graph.oil_change_drivers_december,
    "vehicle_degrees": graph.vehicle_degrees,
    "drivers_shared_vehicle": graph.drivers_shared_vehicle,
    "hops_from_hot_vehicle": graph.hops_from_hot_vehicle,
    "driver_vehicle_components": graph.driver_vehicle_components,
    "supplier_part_components": graph.supplier_part_components,
    "supplier_part_degrees": graph.supplier_part_degrees,
    "city_route_degrees": graph.city_route_degrees,
    "fastest_chains_from_depot": graph.fastest_chains_from_depot,
    "street_importance": graph.street_importance,
    "driver_vehicle_communities": graph.driver_vehicle_communities,
    "empty_runs_between_cities": graph.empty_runs_between_cities,
    # vectors
    "latest_waybill_vectors": vectors.latest_waybill_vectors,
    "duplicate_waybill_vectors": vectors.duplicate_waybill_vectors,
    "knn_new_waybill_vectors": vectors.knn_new_waybill_vectors,
    "embeddings_knn_all": vectors.embeddings_knn_all,
    "knn_waybill_vectors_approx": vectors.knn_waybill_vectors_approx,
    "cluster_waybill_vectors": vectors.cluster_waybill_vectors,
    "embed_reports_tfidf": vectors.embed_reports_tfidf,
    "embed_waybills_tfidf": vectors.embed_waybills_tfidf,
    "similar_waybills_to_text": vectors.similar_waybills_to_text,
    "embed_waybills_learned": vectors.embed_waybills_learned,
    "search_waybills_by_meaning": vectors.search_waybills_by_meaning,
    "vehicle_report_neighbours": vectors.vehicle_report_neighbours,
    "missing_weight_estimates": vectors.missing_weight_estimates,
    # streaming
    "stream_fleet_documents": streaming.stream_fleet_documents,
    "streaming_trips_per_day": streaming.streaming_trips_per_day,
    "streaming_hours_per_vehicle": streaming.streaming_hours_per_vehicle,
    "ingest_monitor_hourly": streaming.ingest_monitor_hourly,
    "stream_search_alerts": streaming.stream_search_alerts,
}
