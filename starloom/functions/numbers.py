"""Parsing numbers from text without failing the job on a bad value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = r"^[+-]?[0-9]+$"


def parse_int(text: Column) -> Column:
    """Text holding a whole number to int; null when it is not one or does not fit."""
    return F.when(text.rlike(_WHOLE), text.try_cast("int"))


def parse_whole_long(text: Column) -> Column:
    """Decimal or scientific-notation text to its exact bigint value.

    ``'1.54111E+12'`` gives 1541110000000. Null when the text is not a number,
    is not a whole number, or does not fit in a bigint.
    """
    exact = text.try_cast("decimal(38,18)")
    return F.when(exact == F.floor(exact), exact.try_cast("bigint"))


def round_half_away(x: Column) -> Column:
    """Round to a whole number, halves away from zero (200.5 -> 201, -200.5 -> -201)."""
    return F.round(x, 0)
