"""Sources and sinks: Parquet snapshots, CSV export and relational databases."""

from tablespoon.sources.tables import Tables, read_table, table_path

__all__ = ["Tables", "read_table", "table_path"]
