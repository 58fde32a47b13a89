"""Keyed merges on plain Parquet tables: first wins, last wins, and column upserts.

"First" and "last" follow an explicit ordering that must be total within a
key; arrival order does not exist in Spark. Each merge is one aggregation
over the union of target and incoming rows, computed as ``min``/``max`` of a
struct whose leading fields are the ordering. That is a plain aggregate, so
Spark combines map-side before the shuffle and a key holding a third of all
rows costs one partial row per task, not one overloaded task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Cols = Sequence[str | Column]


def _order_exprs(order_by: Cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def _pick(df: DataFrame, keys: Sequence[str], order_by: Cols, pick) -> DataFrame:
    values = [c for c in df.columns if c not in keys]
    order = [o.alias(f"_o{i}") for i, o in enumerate(_order_exprs(order_by))]
    row = F.struct(*order, *[F.col(c) for c in values])
    picked = df.groupBy(*keys).agg(pick(row).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in values]).select(*df.columns)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Cols) -> DataFrame:
    """One row per key: the row that is smallest by ``order_by``."""
    return _pick(df, keys, order_by, F.min)


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: Cols) -> DataFrame:
    """One row per key: the row that is largest by ``order_by`` (nulls in its values win too)."""
    return _pick(df, keys, order_by, F.max)


def insert_if_absent(
    target: DataFrame, incoming: DataFrame, keys: Sequence[str], order_by: Cols
) -> DataFrame:
    """Add the first incoming row of each key the target lacks; existing rows never change."""
    fresh = first_per_key(incoming.select(*target.columns), keys, order_by)
    return target.unionByName(fresh.join(target.select(*keys), list(keys), "left_anti"))


def upsert_rows(
    target: DataFrame, incoming: DataFrame, keys: Sequence[str], order_by: Cols
) -> DataFrame:
    """The last row per key, over target and incoming together, replaces earlier ones."""
    return last_per_key(target.unionByName(incoming.select(*target.columns)), keys, order_by)


def upsert_columns(
    target: DataFrame | None,
    incoming: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    kept: Sequence[str],
    updated: Sequence[str],
) -> DataFrame:
    """Merge where ``kept`` columns keep the first value and ``updated`` take the last.

    The result carries ``first_seen`` and ``last_seen`` (structs of the
    ordering) beside each row, so a later merge of older rows can neither roll
    an updated column back nor replace a kept one. Merging the same rows twice
    changes nothing.
    """
    order = F.struct(*[F.col(c) for c in order_by])
    inc = incoming.select(
        *keys, *kept, *updated, order.alias("first_seen"), order.alias("last_seen")
    )
    rows = inc if target is None else target.select(*inc.columns).unionByName(inc)
    merged = rows.groupBy(*keys).agg(
        F.min(F.struct("first_seen", *kept)).alias("_first"),
        F.max(F.struct("last_seen", *updated)).alias("_last"),
    )
    return merged.select(
        *keys,
        *[F.col("_first")[c].alias(c) for c in kept],
        *[F.col("_last")[c].alias(c) for c in updated],
        F.col("_first.first_seen").alias("first_seen"),
        F.col("_last.last_seen").alias("last_seen"),
    )
