"""Sources and sinks: raw files, named tables, catalog views."""
from tabstat.sources.catalog import column_profile, table_row_counts, table_samples
from tabstat.sources.tables import load_table, load_tables

__all__ = [
    "column_profile",
    "load_table",
    "load_tables",
    "table_row_counts",
    "table_samples",
]
