"""Readers and writers: raw tables with explicit schemas, the postal lookup, and sinks."""

from tidymart.sources.schemas import RAW_SCHEMAS, POSTAL_LOOKUP_SCHEMA
from tidymart.sources.tables import load_postal_lookup, load_table, load_tables, table_path
from tidymart.sources.sinks import read_tables, write_table, write_tables

__all__ = [
    "POSTAL_LOOKUP_SCHEMA",
    "RAW_SCHEMAS",
    "load_postal_lookup",
    "load_table",
    "load_tables",
    "read_tables",
    "table_path",
    "write_table",
    "write_tables",
]
