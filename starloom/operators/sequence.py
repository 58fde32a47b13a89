"""Gap-free sequential keys without a single-task global window.

A global ``row_number()`` pulls every row into one task. Instead rows are
(optionally) range-partitioned and sorted by the ordering, frozen in the
checkpoint folder so that placement cannot change between passes, counted per
partition (one small row per partition), and numbered as the partition's
offset plus the row's position inside it. The offsets table has one row per
partition, a size bound known in advance, so it is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import materialize


def sequential_key(
    df: DataFrame,
    name: str,
    order_by: Sequence[str | Column] | None = None,
    start: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` numbering the rows ``start, start+1, ...`` without gaps.

    With ``order_by`` the numbers follow that (total) order; without it the
    assignment is arbitrary but every value is used exactly once.
    """
    cols = df.columns
    if order_by:
        n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    tagged = materialize(df.withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_part", F.shiftright("_mid", 33))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, ["_offset"])
    keyed = tagged.join(F.broadcast(offsets), "_part")
    local = F.col("_mid") - F.shiftleft(F.col("_part"), 33)
    return keyed.select(
        (F.lit(start) + F.col("_offset") + local).cast("bigint").alias(name), *cols
    )
