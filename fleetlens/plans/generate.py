"""Synthetic fleet documents generated for the keys of the loaded tables and written as JSON lines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.synth import synth_trips, synth_vehicles
from fleetlens.plans.fleet import AS_OF
from fleetlens.session import scratch_path
from fleetlens.sources.documents import TRIPS, VEHICLES, read_documents, to_documents, write_documents
from fleetlens.sources.tables import read_table

log = logging.getLogger(__name__)

SEED = 42
TRIP_WINDOW = ("2025-07-01", "2025-12-31")


def generate_vehicle_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               seed: int = SEED, as_of: str = AS_OF) -> DataFrame:
    """One synthetic vehicle document per distinct vehicle_docs id, written as cars.json lines."""
    keys = read_table(spark, data_dir, "vehicle_docs").select(F.col("id").alias("key")).distinct()
    vehicles = synth_vehicles(keys, "key", seed, as_of)
    path = out_dir or scratch_path(spark, "generated_cars")
    written = write_documents(to_documents(vehicles, VEHICLES, "vehicle_id"), path)
    log.info("generated %d vehicle documents in %s", written, path)
    return read_documents(spark, path, VEHICLES).select(*["vehicle_id", *VEHICLES.columns[1:]])


def _written_trips(spark: SparkSession, trips: DataFrame, path: str) -> DataFrame:
    written = write_documents(to_documents(trips, TRIPS, "trip_id"), path)
    log.info("generated %d trip documents in %s", written, path)
    docs = read_documents(spark, path, TRIPS)
    return docs.select(F.col("id").alias("trip_id"), *TRIPS.columns)


def generate_trip_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            seed: int = SEED) -> DataFrame:
    """One synthetic trip document per distinct trip_docs id, linked to a drawn vehicle, as drivers.json lines."""
    keys = read_table(spark, data_dir, "trip_docs").select(F.col("id").alias("key")).distinct()
    parents = read_table(spark, data_dir, "vehicle_docs").select(F.col("id").alias("vid"))
    trips = synth_trips(keys, "key", parents, "vid", seed, *TRIP_WINDOW)
    return _written_trips(spark, trips, out_dir or scratch_path(spark, "generated_drivers"))


def generate_recurring_driver_trips(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                    seed: int = SEED) -> DataFrame:
    """Synthetic trips of the drivers in trip_docs, who recur and change vehicles, one per distinct trip_docs id, as drivers.json lines."""
    docs = read_table(spark, data_dir, "trip_docs")
    keys = docs.select(F.col("id").alias("key")).distinct()
    drivers = docs.select(F.col("body.driver_id").alias("driver_id")).where("driver_id IS NOT NULL")
    parents = read_table(spark, data_dir, "vehicle_docs").select(F.col("id").alias("vid"))
    trips = synth_trips(keys, "key", parents, "vid", seed, *TRIP_WINDOW, drivers=drivers)
    return _written_trips(spark, trips, out_dir or scratch_path(spark, "generated_recurring_drivers"))
