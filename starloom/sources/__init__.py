"""Readers: stored tables, raw JSON and CSV file trees, and period-bounded log reads."""

from starloom.sources.files import (
    daily_log_paths,
    read_catalog_first_records,
    read_catalog_json,
    read_events_csv,
    read_json_by_paths,
    read_log_json,
    read_log_period,
)
from starloom.sources.tables import InputTables, read_table

__all__ = [
    "InputTables", "daily_log_paths", "read_catalog_first_records", "read_catalog_json",
    "read_events_csv", "read_json_by_paths", "read_log_json", "read_log_period", "read_table",
]
