"""Readers for the lab tables and feeds, always with a fixed schema."""

from labflow.sources.tables import LabTables, read_table

__all__ = ["LabTables", "read_table"]
