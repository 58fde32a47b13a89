"""Bounded, repeatable samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTS = 1 << 30


def sample_ids(rows: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` rows, those with the smallest hashes of ``key``.

    Rows whose hash is too large to be chosen are dropped where they are read, so what
    tasks send to be merged doesn't grow with the table. Pass narrow rows and join the rest.
    """
    total = rows.count()
    place = F.pmod(F.xxhash64(key), F.lit(_PARTS))
    if total > 2 * size:
        rows = rows.where(place < int(_PARTS * 2 * size / total))
    return rows.orderBy(place, *rows.columns).limit(size)
