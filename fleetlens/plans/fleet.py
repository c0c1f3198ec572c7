"""The fleet's current state: one version per vehicle and per trip document.

Vehicle and trip documents are re-loaded (exact repeats and corrected versions); the current
version of a document is its row with the latest ``loaded_at``.  A null body gives null fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.text import canonical_vehicle_type
from fleetlens.operators.versions import latest_versions
from fleetlens.sources.tables import read_table

VEHICLE_FIELDS = ["plate", "vehicle_type", "service_date", "fuel_per_100km", "mileage", "inspection_report"]
TRIP_FIELDS = ["driver_id", "driver_name", "trip_date", "vehicle_id", "waybill", "trip_address", "duration"]

# Reporting date of the fleet data.
AS_OF = "2026-01-01"


def current_vehicle_frame(spark: SparkSession, data_dir: str, fields: Sequence[str] = VEHICLE_FIELDS,
                          versions: bool = False) -> DataFrame:
    """Current vehicles: vehicle_id (the document id), the requested body fields and loaded_at."""
    docs = read_table(spark, data_dir, "vehicle_docs")
    cur = latest_versions(docs, list(fields), versions_as="versions" if versions else None)
    return cur.withColumnRenamed("id", "vehicle_id")


def current_trip_frame(spark: SparkSession, data_dir: str, fields: Sequence[str] = TRIP_FIELDS,
                       first_loaded: bool = False) -> DataFrame:
    """Current trips: trip_id (the document id), the requested body fields and loaded_at."""
    docs = read_table(spark, data_dir, "trip_docs")
    cur = latest_versions(docs, list(fields), first_order_as="first_loaded_at" if first_loaded else None)
    return cur.withColumnRenamed("id", "trip_id")


def typed_vehicles(spark: SparkSession, data_dir: str, fields: Sequence[str] = ("vehicle_type",)) -> DataFrame:
    """Current vehicles with ``vehicle_type`` mapped to its canonical spelling (null when unknown)."""
    cur = current_vehicle_frame(spark, data_dir, list(dict.fromkeys(["vehicle_type", *fields])))
    return cur.withColumn("vehicle_type", canonical_vehicle_type("vehicle_type"))


def vehicle_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vehicle document id, once."""
    return read_table(spark, data_dir, "vehicle_docs").select(F.col("id").alias("vehicle_id")).distinct()
