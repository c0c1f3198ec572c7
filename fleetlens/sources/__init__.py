"""Readers and writers: Parquet tables and JSON-lines fleet documents."""

from fleetlens.sources.tables import read_table

__all__ = ["read_table"]
