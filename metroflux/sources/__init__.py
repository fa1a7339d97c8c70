"""Readers and writers: Parquet and CSV scans, archives, sinks and warehouse tables."""

from metroflux.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
