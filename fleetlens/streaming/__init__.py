"""Structured Streaming jobs: continuous document ingest, daily trip counts, vehicle totals, ingest monitor."""
