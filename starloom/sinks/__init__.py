"""Writers: Parquet tables (plain, partitioned, clustered), quoted CSV, catalog tables."""

from starloom.sinks.tables import (
    create_table,
    drop_table,
    insert_into,
    load_table,
    overwrite_partitions,
    reset_namespace,
    write_csv_quoted,
    write_table,
)

__all__ = [
    "create_table", "drop_table", "insert_into", "load_table", "overwrite_partitions",
    "reset_namespace", "write_csv_quoted", "write_table",
]
