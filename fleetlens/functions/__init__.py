"""Column expressions shared by every job; all run inside the JVM (no Python UDFs)."""

from fleetlens.functions.text import (
    VEHICLE_TYPES,
    canonical_vehicle_type,
    normalize_name,
    normalize_plate,
    squeeze_spaces,
    tokens,
)

__all__ = [
    "VEHICLE_TYPES",
    "canonical_vehicle_type",
    "normalize_name",
    "normalize_plate",
    "squeeze_spaces",
    "tokens",
]
