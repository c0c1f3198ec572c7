"""Document-level jobs: current tables, re-load analysis, text extraction and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.parsing import (
    report_bodywork,
    report_engine,
    report_inspection_date,
    report_oil_change,
    waybill_cargo,
    waybill_remark,
    waybill_route,
    waybill_weight,
)
from fleetlens.functions.text import (
    canonical_vehicle_type,
    normalize_name,
    normalize_plate,
    plate_is_wellformed,
)
from fleetlens.operators.asof import as_of_join
from fleetlens.operators.quality import flag_problems
from fleetlens.operators.versions import latest_versions, version_counts
from fleetlens.plans.fleet import AS_OF, TRIP_FIELDS, VEHICLE_FIELDS, current_trip_frame, current_vehicle_frame, vehicle_ids
from fleetlens.session import scratch_path
from fleetlens.sources.tables import read_table, write_table


def current_vehicles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current vehicle table (one version per vehicle, with its version count) and return it."""
    cur = current_vehicle_frame(spark, data_dir, VEHICLE_FIELDS, versions=True)
    return write_table(cur, out_dir or scratch_path(spark, "current_vehicles"))


def current_trips(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current trip table (one version per trip, with its first load time) and return it."""
    cur = current_trip_frame(spark, data_dir, TRIP_FIELDS, first_loaded=True)
    return write_table(cur, out_dir or scratch_path(spark, "current_trips"))


def duplicate_trip_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip documents loaded more than once: rows, distinct versions and exact repeats."""
    counts = version_counts(read_table(spark, data_dir, "trip_docs"))
    return counts.where(F.col("rows") > 1).select("id", F.col("rows").cast("bigint"), "versions", F.col("exact_repeats").cast("bigint"))


def late_trip_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose first document arrived more than seven days after the trip date."""
    docs = read_table(spark, data_dir, "trip_docs")
    first = docs.groupBy("id").agg(
        F.min_by(F.col("body.trip_date"), "loaded_at").alias("trip_date"), F.min("loaded_at").alias("first_loaded_at")
    )
    late = F.datediff(F.to_date("first_loaded_at"), F.col("trip_date")).cast("int")
    return first.where(F.col("trip_date").isNotNull()).select(
        F.col("id").alias("trip_id"), "trip_date", "first_loaded_at", late.alias("days_late")
    ).where(F.col("days_late") > 7)


def trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose current version differs from their first in duration or waybill."""
    docs = read_table(spark, data_dir, "trip_docs")
    v = latest_versions(docs, ["duration", "waybill"], first_fields=["duration", "waybill"])
    changed_waybill = ~F.col("waybill").eqNullSafe(F.col("first_waybill"))
    changed = ~F.col("duration").eqNullSafe(F.col("first_duration")) | changed_waybill
    return v.where(changed).select(
        F.col("id").alias("trip_id"), "first_duration", F.col("duration").alias("current_duration"),
        changed_waybill.alias("waybill_changed"),
    )


def vehicle_mileage_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles re-loaded with new data: mileage added and service date moved, first to current version."""
    docs = read_table(spark, data_dir, "vehicle_docs")
    v = latest_versions(docs, ["mileage", "service_date"], versions_as="versions", first_fields=["mileage", "service_date"])
    return v.where(F.col("versions") >= 2).select(
        F.col("id").alias("vehicle_id"), "first_mileage", F.col("mileage").alias("current_mileage"),
        (F.col("mileage") - F.col("first_mileage")).alias("mileage_added"),
        "first_service_date", F.col("service_date").alias("current_service_date"),
    )


def extract_waybill_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-text waybills as typed columns: route ends, cargo, weight and remark."""
    trips = current_trip_frame(spark, data_dir, ["waybill"])
    route = waybill_route("waybill")
    return trips.select(
        "trip_id", *[route[c].alias(c) for c in route],
        waybill_cargo("waybill").alias("cargo"), waybill_weight("waybill").alias("weight_kg"),
        waybill_remark("waybill").alias("remark"),
    )


def extract_inspection_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-text inspection reports as typed columns: findings, inspection date and oil-change flag."""
    vehicles = current_vehicle_frame(spark, data_dir, ["inspection_report"])
    r = "inspection_report"
    return vehicles.select(
        "vehicle_id", report_engine(r).alias("engine"), report_bodywork(r).alias("bodywork"),
        report_inspection_date(r).alias("inspection_date"), report_oil_change(r).alias("oil_change"),
    )


def _blank(c: str):
    return F.col(c).isNull() | (F.trim(F.regexp_replace(F.col(c), r"\s+", " ")) == "")


def invalid_vehicle_values(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current vehicles breaking a stated domain, one row per (vehicle, problem); written to quarantine."""
    v = current_vehicle_frame(spark, data_dir, VEHICLE_FIELDS)
    rules = [
        ("fuel_missing", F.col("fuel_per_100km").isNull()),
        ("fuel_out_of_range", ~F.col("fuel_per_100km").between(6.5, 28.0)),
        ("mileage_missing", F.col("mileage").isNull()),
        ("mileage_out_of_range", ~F.col("mileage").between(5000, 350000)),
        ("service_date_missing", F.col("service_date").isNull()),
        ("service_date_future", F.col("service_date") > F.lit(AS_OF).cast("date")),
        ("type_unknown", canonical_vehicle_type("vehicle_type").isNull()),
        ("plate_missing", F.col("plate").isNull()),
        ("plate_malformed", F.col("plate").isNotNull() & ~plate_is_wellformed("plate")),
        ("report_missing", _blank("inspection_report")),
    ]
    rules = [(n, F.coalesce(c, F.lit(False))) for n, c in rules]
    return write_table(flag_problems(v, "vehicle_id", rules), out_dir or scratch_path(spark, "invalid_vehicle_values"))


def invalid_trip_values(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current trips breaking a stated domain, one row per (trip, problem); written to quarantine."""
    t = current_trip_frame(spark, data_dir, TRIP_FIELDS)
    known = vehicle_ids(spark, data_dir).withColumn("_known", F.lit(True))
    t = t.join(known, "vehicle_id", "left")
    rules = [
        ("duration_missing", F.col("duration").isNull()),
        ("duration_out_of_range", ~F.col("duration").between(0.3, 14.0)),
        ("date_missing", F.col("trip_date").isNull()),
        ("date_out_of_range", ~F.col("trip_date").between(F.lit("2025-07-01").cast("date"), F.lit("2025-12-31").cast("date"))),
        ("vehicle_missing", F.col("vehicle_id").isNull()),
        ("vehicle_unknown", F.col("vehicle_id").isNotNull() & F.col("_known").isNull()),
        ("driver_missing", F.col("driver_id").isNull()),
        ("waybill_missing", _blank("waybill")),
    ]
    rules = [(n, F.coalesce(c, F.lit(False))) for n, c in rules]
    return write_table(flag_problems(t, "trip_id", rules), out_dir or scratch_path(spark, "invalid_trip_values"))


def duplicate_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration plates held by two or more current vehicles after normalising look-alike letters."""
    v = current_vehicle_frame(spark, data_dir, ["plate"]).where(F.col("plate").isNotNull())
    out = v.groupBy(normalize_plate("plate").alias("plate")).agg(
        F.count(F.lit(1)).alias("vehicles"), F.min("vehicle_id").alias("first_vehicle_id")
    )
    return out.where(F.col("vehicles") >= 2)


def driver_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers whose name is written in more than one way, and how many names those spellings reduce to."""
    t = current_trip_frame(spark, data_dir, ["driver_id", "driver_name"]).where(
        F.col("driver_id").isNotNull() & F.col("driver_name").isNotNull()
    )
    spellings = t.select("driver_id", "driver_name").distinct()
    out = spellings.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("spellings"), F.count_distinct(normalize_name("driver_name")).alias("names")
    )
    return out.where(F.col("spellings") >= 2)


def trip_vehicle_state(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every current trip with its vehicle's data as known when the trip day began, written as a table.

    Versions of a vehicle that were loaded on the trip day or later change nothing, so reports use no later knowledge.
    """
    trips = current_trip_frame(spark, data_dir, ["vehicle_id", "trip_date"]).select("trip_id", "vehicle_id", "trip_date")
    versions = read_table(spark, data_dir, "vehicle_docs")
    fields = [F.col(f"body.{name}").alias(name) for name in ("mileage", "service_date", "inspection_report")]
    known = as_of_join(trips, versions, "vehicle_id", F.col("trip_date"), "id", "loaded_at", fields)
    return write_table(
        known.select("trip_id", "vehicle_id", "trip_date", "known_at", "mileage", "service_date", "inspection_report"), out_dir or scratch_path(spark, "trip_vehicle_state")
    )
