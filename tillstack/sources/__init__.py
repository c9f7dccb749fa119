"""Raw table schemas, readers and writers."""

from tillstack.sources.tables import (
    RAW_SCHEMAS,
    RAW_TABLES,
    RawTables,
    normalize_names,
    read_source,
)

__all__ = ["RAW_SCHEMAS", "RAW_TABLES", "RawTables", "normalize_names", "read_source"]
