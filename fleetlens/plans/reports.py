"""Fleet reports: usage per vehicle type, monthly reports, search-driven reports and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.numeric import EXACT_SUM_TYPE, exact_mean, exact_sum
from fleetlens.functions.parsing import origin_city, report_oil_change, waybill_remark, waybill_route, waybill_weight
from fleetlens.operators.aggregations import agg_date_histogram, agg_histogram, agg_nested
from fleetlens.operators.search import match_terms, phrase_occurrences
from fleetlens.operators.tables import link_audit, overdue_report, top_per_group, usage_report
from fleetlens.operators.versions import latest_versions
from fleetlens.plans.fleet import AS_OF, current_trip_frame, current_vehicle_frame, typed_vehicles, vehicle_ids
from fleetlens.session import broadcast_if_small
from fleetlens.sources.tables import read_table


def _per_vehicle(trips: DataFrame, extra: dict | None = None) -> DataFrame:
    """Trips pre-aggregated to one row per vehicle (partial aggregation absorbs hot vehicles)."""
    aggs = [F.count(F.lit(1)).alias("trips"), F.sum(F.col("duration").cast("decimal(38,9)")).alias("_hours")]
    aggs += [c.alias(n) for n, c in (extra or {}).items()]
    return trips.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id").agg(*aggs)


def oil_change_usage_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle type: vehicles whose report asks for an oil change, and their trips and hours.

    A vehicle matches when its report has the phrase 'замена масла'.  Trips are reduced to one
    row per vehicle before they meet the (much smaller) vehicle table.
    """
    vehicles = typed_vehicles(spark, data_dir, ["inspection_report"])
    matching = vehicles.where(phrase_occurrences("inspection_report", "замена масла") > 0).select("vehicle_id", "vehicle_type")
    trips = current_trip_frame(spark, data_dir, ["vehicle_id", "duration"])
    out = usage_report(matching, trips, "vehicle_id", "vehicle_id", "vehicle_type", "duration",
                       "vehicles", "trips", "hours")
    return out.select("vehicle_type", "vehicles", "trips", "hours")


def usage_by_vehicle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles, trips and driving hours per vehicle type; trips of unknown vehicles are left out."""
    vehicles = typed_vehicles(spark, data_dir).select("vehicle_id", "vehicle_type")
    trips = current_trip_frame(spark, data_dir, ["vehicle_id", "duration"])
    out = usage_report(vehicles, trips, "vehicle_id", "vehicle_id", "vehicle_type", "duration",
                       "vehicles", "trips", "hours")
    return out.select("vehicle_type", "vehicles", "trips", "hours")


def medicine_trips_by_vehicle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose waybill mentions 'медикаменты', with their hours and cargo weight per vehicle type."""
    trips = current_trip_frame(spark, data_dir, ["vehicle_id", "duration", "waybill"])
    hits = trips.where(match_terms("waybill", all_of=["медикаменты"])).select(
        "vehicle_id", "duration", F.coalesce(waybill_weight("waybill"), F.lit(0)).alias("weight")
    )
    per_vehicle = _per_vehicle(hits, {"_weight": F.sum("weight")})
    vehicles = typed_vehicles(spark, data_dir).select("vehicle_id", "vehicle_type")
    return per_vehicle.join(vehicles, "vehicle_id").groupBy("vehicle_type").agg(
        F.sum("trips").cast("bigint").alias("trips"),
        F.coalesce(F.sum("_hours").cast("double"), F.lit(0.0)).alias("hours"),
        F.coalesce(F.sum("_weight"), F.lit(0)).cast("bigint").alias("weight_kg"),
    )


def overdue_vehicles_still_driven(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles more than 365 days past service at 2026-01-01 that still made trips in December 2025."""
    vehicles = current_vehicle_frame(spark, data_dir, ["service_date"])
    overdue = overdue_report(vehicles, "service_date", AS_OF, 365, ["vehicle_id", "service_date"])
    trips = current_trip_frame(spark, data_dir, ["vehicle_id", "trip_date", "duration"]).where(
        F.col("trip_date").between(F.lit("2025-12-01").cast("date"), F.lit("2025-12-31").cast("date"))
    )
    per_vehicle = _per_vehicle(trips)
    return overdue.join(per_vehicle, "vehicle_id").select(
        "vehicle_id", "service_date", F.col("trips").alias("december_trips"),
        F.coalesce(F.col("_hours").cast("double"), F.lit(0.0)).alias("december_hours"),
    )


def monthly_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, hours and active drivers per calendar month and vehicle type."""
    trips = current_trip_frame(spark, data_dir, ["vehicle_id", "trip_date", "duration", "driver_id"]).where(
        F.col("trip_date").isNotNull() & F.col("vehicle_id").isNotNull()
    )
    vehicles = typed_vehicles(spark, data_dir).select("vehicle_id", "vehicle_type")
    month = F.trunc("trip_date", "month")
    # Pre-aggregate per (month, vehicle, driver) so the join sees one row per active pair.
    pre = trips.groupBy(month.alias("month"), "vehicle_id", "driver_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("duration").cast("decimal(38,9)")).alias("_h")
    )
    joined = pre.join(vehicles, "vehicle_id")
    return joined.groupBy("month", "vehicle_type").agg(
        F.sum("_n").cast("bigint").alias("trips"),
        F.coalesce(F.sum("_h").cast("double"), F.lit(0.0)).alias("hours"),
        F.count_distinct("driver_id").alias("drivers"),
    )


def jam_share_by_origin_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin city: trips, trips whose waybill records 'пробка на МКАД', and their share."""
    trips = current_trip_frame(spark, data_dir, ["waybill"])
    rows = trips.select(origin_city("waybill").alias("origin_city"),
                        (phrase_occurrences("waybill", "пробка на мкад") > 0).alias("jam"))
    out = rows.where(F.col("origin_city").isNotNull()).groupBy("origin_city").agg(
        F.count(F.lit(1)).alias("trips"), F.count(F.when(F.col("jam"), 1)).alias("jammed")
    )
    return out.withColumn("share", F.col("jammed") / F.col("trips"))


def vehicles_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current vehicles per canonical type with their mean fuel consumption."""
    vehicles = typed_vehicles(spark, data_dir, ["fuel_per_100km"])
    return vehicles.groupBy("vehicle_type").agg(
        F.count(F.lit(1)).alias("vehicles"), exact_mean("fuel_per_100km").alias("avg_fuel")
    )


def fuel_mileage_stats_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type: counts, distinct plates, fuel extremes and mean, mileage total, median and 90th percentile."""
    vehicles = typed_vehicles(spark, data_dir, ["plate", "fuel_per_100km", "mileage"])
    return vehicles.groupBy("vehicle_type").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.count_distinct("plate").alias("plates"),
        F.min("fuel_per_100km").alias("fuel_min"),
        F.max("fuel_per_100km").alias("fuel_max"),
        exact_mean("fuel_per_100km").alias("fuel_mean"),
        F.sum("mileage").alias("mileage_sum"),
        F.percentile("mileage", 0.5).cast("double").alias("mileage_median"),
        F.percentile("mileage", 0.9).cast("double").alias("mileage_p90"),
    )


def mileage_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current vehicles per 50,000 km mileage band."""
    vehicles = current_vehicle_frame(spark, data_dir, ["mileage"])
    return agg_histogram(vehicles, "mileage", 50_000, "bucket_start", "vehicles")


def trips_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current trips per calendar month, months without trips filled with 0."""
    trips = current_trip_frame(spark, data_dir, ["trip_date"])
    return agg_date_histogram(trips, "trip_date", "month", True, "month", "trips")


def service_year_type_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each service year, the three vehicle types with the most current vehicles serviced."""
    vehicles = typed_vehicles(spark, data_dir, ["service_date"]).where(
        F.col("service_date").isNotNull() & F.col("vehicle_type").isNotNull()
    )
    out = agg_nested(vehicles, F.year("service_date"), "vehicle_type", 3, "year", "vehicles", "rank")
    return out.select(F.col("year").cast("int"), F.col("rank").cast("int"), "vehicle_type", "vehicles")


def remarks_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per month and waybill remark (null remark is its own group)."""
    trips = current_trip_frame(spark, data_dir, ["trip_date", "waybill"]).where(F.col("trip_date").isNotNull())
    return trips.groupBy(F.trunc("trip_date", "month").alias("month"), waybill_remark("waybill").alias("remark")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def approx_distinct_drivers_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct drivers per vehicle type, within a few percent.

    Each vehicle first gets a HyperLogLog sketch of its drivers (map-side, so the busiest vehicle
    costs no more than any other); the sketches are then unioned per type and estimated.
    """
    trips = current_trip_frame(spark, data_dir, ["vehicle_id", "driver_id"]).where(F.col("vehicle_id").isNotNull())
    sketches = trips.groupBy("vehicle_id").agg(F.hll_sketch_agg("driver_id", 14).alias("_sk"))
    vehicles = typed_vehicles(spark, data_dir).select("vehicle_id", "vehicle_type")
    per_type = sketches.join(vehicles, "vehicle_id").groupBy("vehicle_type").agg(F.hll_union_agg("_sk").alias("_sk"))
    return per_type.select("vehicle_type", F.hll_sketch_estimate("_sk").cast("double").alias("drivers"))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of trip duration per vehicle type from a rank-bounded sketch."""
    trips = current_trip_frame(spark, data_dir, ["vehicle_id", "duration"]).where(
        F.col("vehicle_id").isNotNull() & F.col("duration").isNotNull()
    )
    vehicles = typed_vehicles(spark, data_dir).select("vehicle_id", "vehicle_type")
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], 10_000)
    # trips are skewed by vehicle: the vehicle table is broadcast when its size is proven small
    out = trips.join(broadcast_if_small(vehicles), "vehicle_id").groupBy("vehicle_type").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
    return out.select("vehicle_type", "trips", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def overdue_service_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current vehicles last serviced more than 365 days before 2026-01-01, with their age in days."""
    vehicles = current_vehicle_frame(spark, data_dir, ["service_date"])
    return overdue_report(vehicles, "service_date", AS_OF, 365, ["vehicle_id", "service_date"])


def vehicle_trip_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Used vehicles, idle vehicles and orphan trips (naming no vehicle document)."""
    trips = current_trip_frame(spark, data_dir, ["vehicle_id"])
    return link_audit(vehicle_ids(spark, data_dir), trips, "vehicle_id", "vehicle_id", "trip_id")


def longest_trips_per_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's three longest trips by duration, ties by trip id."""
    trips = current_trip_frame(spark, data_dir, ["vehicle_id", "duration"]).where(
        F.col("vehicle_id").isNotNull() & F.col("duration").isNotNull()
    )
    top = top_per_group(trips.select("vehicle_id", "trip_id", "duration"), "vehicle_id",
                        [F.col("duration").desc(), F.col("trip_id").asc()], 3)
    return top.select("vehicle_id", F.col("rank").cast("int"), "trip_id", "duration")


def cargo_weight_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and cargo weight from each origin city to each destination city (cities lower-cased)."""
    trips = current_trip_frame(spark, data_dir, ["waybill"])
    route = waybill_route("waybill")
    rows = trips.select(
        F.lower(route["origin_city"]).alias("origin_city"), F.lower(route["dest_city"]).alias("dest_city"),
        waybill_weight("waybill").alias("w"),
    ).where(F.col("origin_city").isNotNull())
    return rows.groupBy("origin_city", "dest_city").agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum("w"), F.lit(0)).cast("bigint").alias("weight_kg"),
        F.count(F.when(F.col("w").isNull(), 1)).alias("unweighed"),
    )


def driver_hours_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and driving hours per driver and calendar month."""
    trips = current_trip_frame(spark, data_dir, ["driver_id", "trip_date", "duration"]).where(
        F.col("driver_id").isNotNull() & F.col("trip_date").isNotNull()
    )
    return trips.groupBy("driver_id", F.trunc("trip_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"), exact_sum("duration").alias("hours")
    )


def orphan_trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: current trips, trips naming an unknown vehicle and trips naming none."""
    trips = current_trip_frame(spark, data_dir, ["vehicle_id", "trip_date"]).where(F.col("trip_date").isNotNull())
    known = vehicle_ids(spark, data_dir).withColumn("_known", F.lit(True))
    rows = trips.join(known, "vehicle_id", "left")
    return rows.groupBy(F.trunc("trip_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(F.col("vehicle_id").isNotNull() & F.col("_known").isNull(), 1)).alias("orphans"),
        F.count(F.when(F.col("vehicle_id").isNull(), 1)).alias("unlinked"),
    )


def weekly_vehicle_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and hours per current vehicle and ISO week (Monday), weeks without trips filled with 0.

    Every vehicle's weeks run from its first to its last week with a trip; each vehicle's own
    calendar is generated with ``sequence``, so no vehicle × week cross product is formed.
    """
    trips = current_trip_frame(spark, data_dir, ["vehicle_id", "trip_date", "duration"]).where(
        F.col("vehicle_id").isNotNull() & F.col("trip_date").isNotNull()
    )
    week = F.date_trunc("week", F.col("trip_date")).cast("date")
    weekly = trips.groupBy("vehicle_id", week.alias("week")).agg(F.count(F.lit(1)).alias("trips"), exact_sum("duration").alias("hours"))
    span = weekly.groupBy("vehicle_id").agg(F.min("week").alias("_lo"), F.max("week").alias("_hi"))
    calendar = span.select("vehicle_id", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 7 DAYS"))).alias("week"))
    vehicles = typed_vehicles(spark, data_dir).select("vehicle_id", "vehicle_type")
    filled = calendar.join(weekly, ["vehicle_id", "week"], "left").join(vehicles, "vehicle_id")
    return filled.select(
        "vehicle_id", "vehicle_type", "week", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
        F.coalesce("hours", F.lit(0.0)).alias("hours"),
    )


def driver_route_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and (origin, destination) city pair: trips and their share of the driver's routed trips."""
    from pyspark.sql import Window

    trips = current_trip_frame(spark, data_dir, ["driver_id", "waybill"]).where(F.col("driver_id").isNotNull())
    route = waybill_route("waybill")
    legs = trips.select(
        "driver_id", F.lower(route["origin_city"]).alias("origin_city"), F.lower(route["dest_city"]).alias("dest_city")
    ).where(F.col("origin_city").isNotNull())
    pairs = legs.groupBy("driver_id", "origin_city", "dest_city").agg(F.count(F.lit(1)).alias("trips"))
    total = F.sum("trips").over(Window.partitionBy("driver_id"))
    return pairs.withColumn("share", F.col("trips") / total)


def vehicle_use_since_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every vehicle has been driven since its last preventive service, and whether its report asks for an oil change.

    Trips are summed per vehicle and day before the join, so a hot vehicle brings one row a day.
    """
    vehicles = current_vehicle_frame(spark, data_dir, ["service_date", "inspection_report"]).select(
        "vehicle_id", "service_date", report_oil_change("inspection_report").alias("oil_change")
    )
    trips = current_trip_frame(spark, data_dir, ["vehicle_id", "trip_date", "duration"]).where("vehicle_id IS NOT NULL AND trip_date IS NOT NULL")
    days = trips.groupBy(F.col("vehicle_id").alias("used"), "trip_date").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("duration").cast(EXACT_SUM_TYPE)).alias("h"))
    later = (F.col("vehicle_id") == F.col("used")) & (F.col("trip_date") > F.col("service_date"))
    use = vehicles.join(days, later, "left").groupBy("vehicle_id", "service_date", "oil_change").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("trips"), F.coalesce(F.sum("h").cast("double"), F.lit(0.0)).alias("hours"), F.max("trip_date").alias("last_trip_date")
    )
    served = F.col("service_date").isNotNull()
    return use.select("vehicle_id", "service_date", F.when(served, F.col("trips")).alias("trips"), F.when(served, F.col("hours")).alias("hours"), "last_trip_date", "oil_change")


def corrected_trip_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle type, how often trips are re-sent and how far the corrections move their duration."""
    trips = latest_versions(
        read_table(spark, data_dir, "trip_docs"), ["vehicle_id", "duration"], first_order_as="first_loaded_at", first_fields=["duration"]
    )
    types = typed_vehicles(spark, data_dir).select("vehicle_id", "vehicle_type")
    typed = trips.join(broadcast_if_small(types), "vehicle_id", "left")
    resent = F.col("loaded_at") > F.col("first_loaded_at")
    drift = F.when(resent, F.abs(F.col("duration") - F.col("first_duration")))
    count = lambda condition: F.count(F.when(resent & condition, 1))
    return typed.withColumn("drift", drift).groupBy("vehicle_type").agg(
        F.count(F.lit(1)).alias("trips"), count(F.lit(True)).alias("resent"), count(F.col("duration") > F.col("first_duration")).alias("longer"),
        count(F.col("duration") < F.col("first_duration")).alias("shorter"), exact_mean("drift").alias("mean_drift"), F.percentile("drift", 0.5).alias("median_drift"),
    )


def service_interval_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle type, the days between a vehicle's successive service dates across all versions of its document."""
    dates = read_table(spark, data_dir, "vehicle_docs").select(F.col("id").alias("vehicle_id"), F.col("body.service_date").alias("served")).where("served IS NOT NULL").distinct()
    before = F.lag("served").over(Window.partitionBy("vehicle_id").orderBy("served"))
    intervals = dates.select("vehicle_id", F.datediff("served", before).alias("days")).where("days IS NOT NULL")
    typed = intervals.join(typed_vehicles(spark, data_dir).select("vehicle_id", "vehicle_type"), "vehicle_id")
    return typed.groupBy("vehicle_type").agg(
        F.count_distinct("vehicle_id").alias("vehicles"), F.count(F.lit(1)).alias("intervals"), F.min("days").alias("min_days"), F.max("days").alias("max_days"),
        F.avg("days").alias("mean_days"), F.percentile("days", 0.5).alias("median_days"),
    )
