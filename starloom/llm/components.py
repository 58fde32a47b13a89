"""Connected groups of a graph given as a table of links.

Links are contracted towards the smallest node of each neighbourhood, by turns
over all neighbours and over smaller neighbours only (the large-star and
small-star steps), until nothing changes. A round costs two aggregations and
joins; the rounds grow with the logarithm of the longest chain. Each round's
links are written to the shared checkpoint folder, so a lost executor costs
one round at most, and nothing but two totals reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import materialize


def _contract(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Links between each node's neighbours and the smallest node among them and itself."""
    if smaller_only:
        pairs = links
    else:
        pairs = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    linked = pairs.join(least, "a")
    if smaller_only:
        moved = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    else:
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a > b").distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node of its group.

    ``links`` has two bigint columns ``a`` and ``b``; direction, repeats, loops
    and links with a null end don't matter. Returns ``node`` and ``group`` with
    one row per node that has a link to another node (a group's smallest node
    included); without links it is empty.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = materialize(links.distinct())
    totals = None
    while True:
        links = materialize(_contract(_contract(links, False), True))
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == totals:
            break
        totals = now
    members = links.select(F.col("a").alias("node"), F.col("b").alias("group"))
    return members.unionByName(members.select(F.col("group").alias("node"), "group").distinct())
