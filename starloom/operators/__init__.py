"""Reusable operators: keyed merges, gap-free keys, lookup layout and quality checks."""
from starloom.operators.merge import (
    first_per_key,
    insert_if_absent,
    last_per_key,
    upsert_columns,
    upsert_rows,
)
from starloom.operators.sequence import sequential_key

__all__ = [
    "first_per_key", "insert_if_absent", "last_per_key",
    "sequential_key", "upsert_columns", "upsert_rows",
]
