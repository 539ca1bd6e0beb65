"""Readers and writers for files and databases."""

from verdant.sources.files import (
    CSV_READ_OPTIONS,
    CSV_WRITE_OPTIONS,
    JSON_OPTIONS,
    conform,
    preview_csv,
    read_csv,
    read_format,
    read_partition,
    read_partitioned,
    schema_report,
    write_format,
    write_partitioned,
)
from verdant.sources.jdbc import read_jdbc_ranges, write_jdbc

__all__ = [
    "CSV_READ_OPTIONS",
    "CSV_WRITE_OPTIONS",
    "JSON_OPTIONS",
    "conform",
    "preview_csv",
    "read_csv",
    "read_format",
    "read_jdbc_ranges",
    "read_partition",
    "read_partitioned",
    "write_format",
    "write_jdbc",
    "write_partitioned",
]
