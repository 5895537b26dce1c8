"""Readers, catalog registration and writers."""

from marketlens.sources.catalog import ExternalTable, external_table
from marketlens.sources.sinks import (
    add_version,
    newest_version,
    read_report,
    store_report,
    write_lines,
    write_report,
    write_table,
)
from marketlens.sources.tables import (
    SCHEMAS,
    TABLE_FORMATS,
    load,
    read_delimited,
    read_key_value,
    read_lines,
    read_table,
    table_path,
)

__all__ = [
    "SCHEMAS",
    "TABLE_FORMATS",
    "ExternalTable",
    "add_version",
    "external_table",
    "load",
    "newest_version",
    "read_delimited",
    "read_key_value",
    "read_lines",
    "read_report",
    "read_table",
    "store_report",
    "table_path",
    "write_lines",
    "write_report",
    "write_table",
]
