"""Epoch-millisecond conversion and calendar attributes (UTC session assumed)."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp that keeps the milliseconds."""
    return F.timestamp_millis(ms)


def epoch_ms_to_second(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp truncated to the whole second (``ms div 1000``)."""
    return F.date_trunc("second", F.timestamp_millis(ms))


def weekday_sunday0(ts: Column) -> Column:
    """Day of week numbered Sunday = 0 ... Saturday = 6."""
    return F.dayofweek(ts) - 1


def in_months(months: Iterable[tuple[int, int]]) -> Column:
    """Whether the columns year and month name one of ``months``; prunes tables partitioned by them."""
    return reduce(
        lambda found, ym: found | ((F.col("year") == ym[0]) & (F.col("month") == ym[1])), months, F.lit(False)
    )


def calendar_columns(ts: Column, monday_first: bool = False) -> dict[str, Column]:
    """Hour, day of month, ISO week, month, year and weekday of ``ts``; day 0 is Sunday, or Monday if asked for."""
    return {
        "hour": F.hour(ts),
        "day": F.dayofmonth(ts),
        "week": F.weekofyear(ts),
        "month": F.month(ts),
        "year": F.year(ts),
        "weekday": F.weekday(ts) if monday_first else weekday_sunday0(ts),
    }
