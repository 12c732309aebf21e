"""Readers and writers: parquet tables, CSV files, text logs and saved search pages."""
from podium.sources.tables import entries, read_table, table_path

__all__ = [
    "entries",
    "read_table",
    "table_path",
]
