"""Column expressions: time conversion, number parsing, keys and text parsing.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation.
"""
from starloom.functions.numbers import parse_int, parse_whole_long, round_half_away
from starloom.functions.timefuncs import (
    calendar_columns,
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    in_months,
    weekday_sunday0,
)

__all__ = [
    "calendar_columns", "epoch_ms_to_second",
    "epoch_ms_to_timestamp", "in_months", "parse_int", "parse_whole_long",
    "round_half_away", "weekday_sunday0",
]
