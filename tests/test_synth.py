"""Synthetic documents: stated ranges, templates that parse back, links that resolve, partition independence."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetlens.functions.parsing import report_bodywork, report_engine, report_inspection_date, waybill_route, waybill_weight
from fleetlens.functions.text import plate_is_wellformed
from fleetlens.operators.synth import synth_trips, synth_vehicles


def keys(spark, n, parts):
    # sparse keys with gaps, as real document ids are
    return spark.range(0, n * 3, 3, numPartitions=parts).select((F.col("id") + 7).alias("key"))


def test_vehicles_within_ranges_and_repeatable(spark):
    a = synth_vehicles(keys(spark, 500, 1), "key", 42, "2026-01-01")
    b = synth_vehicles(keys(spark, 500, 7).repartition(5), "key", 42, "2026-01-01")
    assert sorted(a.collect()) == sorted(b.collect())
    rows = a.select("*", plate_is_wellformed("plate").alias("ok"), report_engine("inspection_report").alias("e"),
                    report_bodywork("inspection_report").alias("b"), report_inspection_date("inspection_report").alias("d")).collect()
    assert len(rows) == 500
    for r in rows:
        assert r.ok and r.e and r.b and r.d is not None
        assert dt.date(2024, 1, 1) <= r.service_date <= dt.date(2026, 1, 1)
        assert 6.5 <= r.fuel_per_100km <= 28.0 and round(r.fuel_per_100km, 1) == r.fuel_per_100km
        assert 5000 <= r.mileage <= 350000
    assert len({r.vehicle_type for r in rows}) == 6
    c = synth_vehicles(keys(spark, 500, 1), "key", 43, "2026-01-01")
    assert sorted(c.collect()) != sorted(a.collect())


def test_trips_link_to_vehicles_and_parse(spark):
    vehicles = keys(spark, 40, 2).select(F.col("key").alias("vid"))
    trips = synth_trips(keys(spark, 800, 3), "key", vehicles, "vid", 42, "2025-07-01", "2025-12-31")
    route = waybill_route("waybill")
    rows = trips.select("*", route["origin_city"].alias("oc"), route["dest_house"].alias("dh"), waybill_weight("waybill").alias("w")).collect()
    assert len(rows) == 800
    vids = {r.vid for r in vehicles.collect()}
    for r in rows:
        assert r.vehicle_id in vids and r.driver_id == r.trip_id
        assert r.oc and 1 <= r.dh <= 100 and 200 <= r.w <= 5000
        assert dt.date(2025, 7, 1) <= r.trip_date <= dt.date(2025, 12, 31)
        assert 0.3 <= r.duration <= 14.0 and len(r.driver_name.split(" ")) >= 3
    assert len({r.vehicle_id for r in rows}) > 30  # uniform over the parents


def test_recurring_drivers_keep_their_name(spark, sf0001):
    from fleetlens.plans.generate import generate_recurring_driver_trips
    from fleetlens.sources.tables import read_table

    docs = read_table(spark, sf0001, "trip_docs")
    drivers = {r[0] for r in docs.select("body.driver_id").distinct().collect()} - {None}
    rows = generate_recurring_driver_trips(spark, sf0001).collect()
    assert sorted(r.trip_id for r in rows) == sorted(r.id for r in docs.select("id").distinct().collect())
    assert {r.driver_id for r in rows} <= drivers and len({r.driver_id for r in rows}) > len(drivers) / 2
    assert len({(r.driver_id, r.driver_name) for r in rows}) == len({r.driver_id for r in rows})
    assert all(v is not None for r in rows for v in r)
    assert sorted(rows) == sorted(generate_recurring_driver_trips(spark, sf0001).collect())
