"""Declared schemas, table readers and writers."""

from reelmart.sources.schemas import RAW_SCHEMAS_DDL, RAW_TABLES, schema_of
from reelmart.sources.tables import (
    SchemaMismatch,
    Tables,
    load_checked_tables,
    load_raw_tables,
    load_tables,
    read_table,
)

__all__ = [
    "RAW_SCHEMAS_DDL", "RAW_TABLES", "schema_of", "SchemaMismatch", "Tables",
    "load_checked_tables", "load_raw_tables", "load_tables", "read_table",
]
