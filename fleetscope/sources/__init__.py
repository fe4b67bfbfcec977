"""Readers and writers: Parquet tables, CSV exports, stored and live range-query responses."""

from fleetscope.sources.tables import read_table

__all__ = ["read_table"]
