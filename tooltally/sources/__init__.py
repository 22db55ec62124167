"""Source tables and result sinks."""

from tooltally.sources.sinks import (
    append_rows, bucketed_write, clustered_write, create_table, drop_dates, overwrite_dates, replace_dates, replace_from_min,
    replace_range, replace_table, stage, table_dates, unstage,
)
from tooltally.sources.tables import (
    Sources, load_catalog_sources, load_sources, read_source, scan_jdbc, scan_table,
)

__all__ = [
    "Sources", "append_rows", "bucketed_write", "clustered_write", "create_table", "drop_dates", "load_catalog_sources", "load_sources",
    "overwrite_dates", "read_source", "replace_dates", "replace_from_min", "replace_range", "replace_table",
    "scan_jdbc", "scan_table", "stage", "table_dates", "unstage",
]
