"""Readers and writers: Parquet tables, CSV, text, JDBC, file inventories and
commit-logged folders for exactly-once appends."""

from lineforge.sources.files import (
    csv_append,
    csv_scan,
    csv_write,
    file_inventory,
    read_table,
    text_scan,
    text_write,
    text_write_single,
)

__all__ = [
    "csv_append",
    "csv_scan",
    "csv_write",
    "file_inventory",
    "read_table",
    "text_scan",
    "text_write",
    "text_write_single",
]
