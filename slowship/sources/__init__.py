"""Readers and writers: declared-schema table scans, CSV files and history logs."""

from slowship.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
