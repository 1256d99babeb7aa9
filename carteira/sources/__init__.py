"""Readers: the project's tables, notifications, object listings, JSON exports."""

from carteira.sources.tables import read_table, table_path
from carteira.sources.listing import parquet_objects, latest_file_per_partition
from carteira.sources.raw_store import list_objects, read_raw_store

__all__ = [
    "read_table", "table_path",
    "parquet_objects",
    "list_objects", "read_raw_store",
]
