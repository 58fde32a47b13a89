"""The welfare feeds month by month: a paired table and the latest figures of each city.

Both tables are live tables (see :mod:`starloom.sinks.live`). A delivery is a few months of
one or both feeds; what it brings decides the result, not when it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.merge import upsert_rows
from starloom.plans.staging import Staged, stage_breakdown, stage_payments
from starloom.schemas import BENEFIT_BREAKDOWN, BENEFIT_COUNTS, CITY_PAYMENTS
from starloom.session import written_once
from starloom.sinks.live import LiveTables

CITY_MONTH = ["city_code", "year_month"]
TOTALS = ["family_count", "city_expenses"]
KINDS = ["state_iso", *BENEFIT_COUNTS]
PAIRED = T.StructType([*CITY_PAYMENTS.fields, *(BENEFIT_BREAKDOWN[c] for c in KINDS)])


def _months(rows: DataFrame) -> list[int]:
    """The months that a delivery holds: a few, whatever the number of cities."""
    return sorted(r[0] for r in rows.select("year_month").distinct().collect())


def load_months(
    spark: SparkSession, root: str, payments: DataFrame | None = None, breakdown: DataFrame | None = None,
    months: list[int] | None = None,
) -> None:
    """Fold the staged rows of delivered months into the paired table.

    A feed's rows replace that feed's share of their months; the other feed's share stays, so a
    month is complete once both have arrived, in either order. Other months keep their files.
    ``months`` names the months that each given feed holds, where the caller knows them.
    """
    tables = LiveTables(spark, root)
    arrived = [[] if feed is None else months or _months(feed) for feed in (payments, breakdown)]

    def delivered(values: dict[str, str]) -> bool:
        return any(int(values["year_month"]) in found for found in arrived)

    shares = []
    for feed, now, columns in ((payments, arrived[0], TOTALS), (breakdown, arrived[1], KINDS)):
        kept = tables.read("benefits", PAIRED, lambda v: delivered(v) and int(v["year_month"]) not in now)
        share = kept.where(F.col(columns[0]).isNotNull()).select(*CITY_MONTH, *columns)
        shares.append(share if feed is None else share.unionByName(feed.select(*CITY_MONTH, *columns)))
    with tables.change() as change:
        change.drop("benefits", keep=lambda v: not delivered(v))
        change.add("benefits", shares[0].join(shares[1], CITY_MONTH, "full").select(PAIRED.fieldNames()), ["year_month"])


def _quarantine(tables: LiveTables, name: str, feed: Staged) -> None:
    with tables.change() as change:
        change.drop(name)
        change.add(name, feed.rejects)


def job_monthly_benefits(spark: SparkSession, raw_payments: DataFrame, raw_breakdown: DataFrame, root: str) -> DataFrame:
    """Load both feeds as they are published, one month after another, and return the paired table.

    Rejected rows are kept with their reasons in rejected_payments and rejected_breakdown.
    """
    tables = LiveTables(spark, root)
    feeds = {"rejected_payments": stage_payments(raw_payments), "rejected_breakdown": stage_breakdown(raw_breakdown)}
    for name, feed in feeds.items():
        _quarantine(tables, name, feed)
    by_month = [feed.rows.repartitionByRange("year_month").sortWithinPartitions("year_month") for feed in feeds.values()]
    with written_once(by_month[0]) as payments, written_once(by_month[1]) as breakdown:
        published = [(feed, set(_months(feed))) for feed in (payments, breakdown)]
        for month in sorted(published[0][1] | published[1][1]):
            arrived = [feed.where(F.col("year_month") == month) if month in months else None for feed, months in published]
            load_months(spark, root, *arrived, months=[month])
    return tables.read("benefits", PAIRED)


def renew_latest(spark: SparkSession, root: str, payments: DataFrame) -> None:
    """Merge staged payments into the table of each city's latest month; older months change nothing."""
    tables = LiveTables(spark, root)
    stored = tables.read("latest", CITY_PAYMENTS)
    with tables.change() as change:
        change.drop("latest")
        change.add("latest", upsert_rows(stored, payments, ["city_code"], ["year_month"]))


def latest_payments(spark: SparkSession, raw_payments: DataFrame, root: str) -> DataFrame:
    """Keep the latest month of every city while months are published one after another."""
    by_month = stage_payments(raw_payments).rows.repartitionByRange("year_month").sortWithinPartitions("year_month")
    with written_once(by_month) as payments:
        for month in _months(payments):
            renew_latest(spark, root, payments.where(F.col("year_month") == month))
    return LiveTables(spark, root).read("latest", CITY_PAYMENTS)
