"""Input tables: declared schemas and batch loaders for the rental tables."""

from rentwise.sources.tables import (
    RENTAL_COLUMNS,
    SCHEMAS,
    RentalTables,
    load_tables,
    read_table,
    table_path,
    tables_from_frames,
)

__all__ = [
    "RENTAL_COLUMNS",
    "SCHEMAS",
    "RentalTables",
    "load_tables",
    "read_table",
    "table_path",
    "tables_from_frames",
]
