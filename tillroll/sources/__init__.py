"""Readers for the raw shop tables, each with a declared schema."""

from tillroll.sources.shop import ShopData
from tillroll.sources.tables import (
    SCHEMAS,
    SchemaMismatch,
    check_schema,
    read_csv_table,
    read_named,
    read_table,
    table_path,
    typed_logs,
)

__all__ = [
    "SCHEMAS", "SchemaMismatch", "ShopData", "check_schema", "read_csv_table", "read_named", "read_table",
    "table_path", "typed_logs",
]
