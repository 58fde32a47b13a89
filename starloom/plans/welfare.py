"""Welfare-payment mart: fact, dimensions and spending analytics.

Everything starts from the staged feeds (:func:`stage_payments`,
:func:`stage_breakdown`), so quarantined rows never reach a total. Families
helped recur every month, so they are averaged over months, never summed,
whenever a yearly family figure is reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.sequence import sequential_key
from starloom.plans.staging import stage_breakdown, stage_payments
from starloom.schemas import BENEFIT_COUNTS

MONTH_KEY = ["city_code", "year_month"]


def fact_benefit(raw_payments: DataFrame) -> DataFrame:
    """One row per staged city-month, keyed 1, 2, 3 ... in (year_month, city_code) order."""
    rows = stage_payments(raw_payments).rows.select(*MONTH_KEY)
    keyed = sequential_key(rows, "benefit_key", order_by=["year_month", "city_code"], start=1)
    return keyed.select("benefit_key", *MONTH_KEY)


def dim_value_description(raw_payments: DataFrame) -> DataFrame:
    """Families helped and money spent per staged city-month."""
    return stage_payments(raw_payments).rows.select(*MONTH_KEY, "family_count", "city_expenses")


def dim_benefit_amount(raw_breakdown: DataFrame) -> DataFrame:
    """State and the six benefit counts per staged city-month."""
    return stage_breakdown(raw_breakdown).rows.select(*MONTH_KEY, "state_iso", *BENEFIT_COUNTS)


def _year(col: str = "year_month"):
    return (F.col(col) / 100).cast("int")


def spending_audit(raw_payments: DataFrame, raw_breakdown: DataFrame, pledges: DataFrame) -> DataFrame:
    """Each city's yearly pledge of families and budget against what was paid.

    One row per (city, year) found in the pledges or the staged payments.
    ``actual_families`` is the mean monthly family count.
    """
    pay = stage_payments(raw_payments).rows
    actual = pay.groupBy("city_code", _year().alias("year")).agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        F.sum("city_expenses").cast("bigint").alias("actual_budget"),
        F.avg("family_count").alias("actual_families"),
    )
    latest_state = (
        stage_breakdown(raw_breakdown).rows.groupBy("city_code")
        .agg(F.max(F.struct("year_month", "state_iso")).alias("_s"))
        .select("city_code", F.col("_s.state_iso").alias("state_iso"))
    )
    pledged = pledges.select(
        F.col("city_code").cast("int").alias("city_code"), F.col("year").cast("int").alias("year"),
        F.col("pledged_families").cast("int").alias("pledged_families"),
        F.col("pledged_budget").cast("bigint").alias("pledged_budget"),
    ).dropDuplicates(["city_code", "year"])
    both = actual.join(pledged, ["city_code", "year"], "full").join(latest_state, "city_code", "left")
    return both.select(
        "city_code", "year", "state_iso",
        F.coalesce("months", F.lit(0)).cast("int").alias("months"),
        "actual_budget", "actual_families", "pledged_families", "pledged_budget",
        (F.col("actual_budget") - F.col("pledged_budget")).alias("budget_gap"),
        (F.col("actual_families") - F.col("pledged_families")).alias("families_gap"),
        (F.col("actual_families") >= F.col("pledged_families")).alias("families_met"),
        (F.col("actual_budget") <= F.col("pledged_budget")).alias("within_budget"),
    )


def state_benefit_monthly(raw_breakdown: DataFrame) -> DataFrame:
    """Cities and benefit totals per normalised state and month."""
    rows = stage_breakdown(raw_breakdown).rows
    totals = [F.sum(c).cast("bigint").alias(c.replace("_benefits", "_total")) for c in BENEFIT_COUNTS]
    return rows.groupBy("state_iso", "year_month").agg(
        F.count_distinct("city_code").alias("cities"), *totals
    )


def city_spend_per_family(raw_payments: DataFrame) -> DataFrame:
    """Yearly spend per family-month and year-on-year spending growth per city."""
    pay = stage_payments(raw_payments).rows
    yearly = pay.groupBy("city_code", _year().alias("year")).agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        F.sum("city_expenses").cast("bigint").alias("total_expenses"),
        F.sum("family_count").cast("bigint").alias("family_months"),
    )
    prior = yearly.select(
        "city_code", (F.col("year") + 1).alias("year"), F.col("total_expenses").alias("_prior")
    )
    out = yearly.join(prior, ["city_code", "year"], "left")
    return out.select(
        "city_code", "year", "months", "total_expenses", "family_months",
        F.when(F.col("family_months") != 0, F.col("total_expenses") / F.col("family_months"))
        .alias("spend_per_family_month"),
        F.when(F.col("_prior") != 0, F.col("total_expenses") / F.col("_prior") - 1).alias("expense_growth"),
    )


def benefit_mix_share(raw_breakdown: DataFrame) -> DataFrame:
    """Share of each benefit kind in all benefits paid, per state and year."""
    rows = stage_breakdown(raw_breakdown).rows
    sums = rows.groupBy("state_iso", _year().alias("year")).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in BENEFIT_COUNTS]
    )
    total = sum((F.col(c) for c in BENEFIT_COUNTS[1:]), F.col(BENEFIT_COUNTS[0]))
    sums = sums.withColumn("all_benefits", total)
    shares = [
        F.when(F.col("all_benefits") != 0, F.col(c) / F.col("all_benefits"))
        .alias(c.replace("_benefits", "_share"))
        for c in BENEFIT_COUNTS
    ]
    return sums.select("state_iso", "year", "all_benefits", *shares)


def payments_without_breakdown(raw_payments: DataFrame, raw_breakdown: DataFrame, since: int = 201401) -> DataFrame:
    """City-months in exactly one of the two staged feeds, from ``since`` on."""
    pay = stage_payments(raw_payments).rows.where(F.col("year_month") >= since).select(
        *MONTH_KEY, F.lit(True).alias("_pay")
    )
    brk = stage_breakdown(raw_breakdown).rows.where(F.col("year_month") >= since).select(
        *MONTH_KEY, F.lit(True).alias("_brk")
    )
    both = pay.join(brk, MONTH_KEY, "full")
    return both.where(F.col("_pay").isNull() | F.col("_brk").isNull()).select(
        *MONTH_KEY,
        F.when(F.col("_brk").isNull(), F.lit("breakdown")).otherwise(F.lit("payments")).alias("missing_from"),
    )


def spending_rollup(raw_payments: DataFrame) -> DataFrame:
    """Spending by state and year with subtotals per state, per year and overall (a cube)."""
    pay = stage_payments(raw_payments).rows.select(
        (F.col("city_code") / 100000).cast("int").alias("state_code"),
        _year().alias("year"), "city_code", "city_expenses", "family_count",
    )
    return pay.cube("state_code", "year").agg(
        F.sum("city_expenses").cast("bigint").alias("total_expenses"),
        F.sum("family_count").cast("bigint").alias("family_months"),
        F.count_distinct("city_code").alias("cities"),
    )


__all__ = [
    "benefit_mix_share", "benefit_per_family_state", "city_spend_per_family", "dim_benefit_amount",
    "dim_value_description", "fact_benefit", "payments_without_breakdown", "spending_audit",
    "spending_rollup", "state_benefit_monthly",
]


def benefit_per_family_state(raw_payments: DataFrame, raw_breakdown: DataFrame) -> DataFrame:
    """Benefits paid per family-month, by state and year, over city-months present in both feeds.

    ``benefits`` sums the six counts, ``family_months`` sums the monthly
    family counts of the same city-months; the ratio is null when no family
    was paid. Both sides are one row per city-month, so the join cannot fan
    out.
    """
    pay = stage_payments(raw_payments).rows.select(*MONTH_KEY, "family_count")
    brk = stage_breakdown(raw_breakdown).rows
    total = sum((F.col(c) for c in BENEFIT_COUNTS[1:]), F.col(BENEFIT_COUNTS[0]))
    both = brk.select(*MONTH_KEY, "state_iso", total.alias("_benefits")).join(pay, MONTH_KEY)
    out = both.groupBy("state_iso", _year().alias("year")).agg(
        F.count_distinct("city_code").alias("cities"),
        F.sum("_benefits").cast("bigint").alias("benefits"),
        F.sum("family_count").cast("bigint").alias("family_months"),
    )
    return out.withColumn(
        "benefits_per_family_month",
        F.when(F.col("family_months") != 0, F.col("benefits") / F.col("family_months")),
    )


def unusual_spending_months(raw_payments: DataFrame, limit: float = 0.15) -> DataFrame:
    """City-months whose spending per family departs by more than ``limit`` from the city's twelve months before.

    The twelve are calendar months; missing ones are left out, not replaced by earlier ones. Money
    spent on no family is always listed. Months that can't be compared otherwise are not.
    """
    pay = stage_payments(raw_payments).rows
    month = F.floor(F.col("year_month") / 100) * 12 + F.col("year_month") % 100
    before = Window.partitionBy("city_code").orderBy("_month").rangeBetween(-12, -1)
    compared = pay.withColumn("_month", month).select(
        *MONTH_KEY, "family_count", "city_expenses",
        F.try_divide("city_expenses", "family_count").alias("spend"),
        F.try_divide(F.sum("city_expenses").over(before), F.sum("family_count").over(before)).alias("usual_spend"),
    )
    departs = F.try_divide("spend", "usual_spend") - 1
    unhelped = (F.col("family_count") == 0) & (F.col("city_expenses") != 0)
    return compared.withColumn("deviation", departs).where((F.abs("deviation") > limit) | unhelped).select(
        *MONTH_KEY, "spend", "usual_spend", "deviation"
    )


def payment_interruptions(payments: DataFrame) -> DataFrame:
    """Runs of calendar months without a payment that follow a paid month of the city.

    A month is paid if a row of it has families or money above 0. A run that no payment
    ends lasts until the latest month of the feed.
    """
    def month(number: Column) -> Column:
        return (F.floor(number / 12) * 100 + number % 12 + 1).cast("int")

    index = F.floor(F.col("year_month") / 100) * 12 + F.col("year_month") % 100 - 1
    known = payments.where((F.col("year_month") % 100).between(1, 12)).withColumn("month", index)
    latest = known.agg(F.max("month")).first()[0]
    paid = known.where("family_count > 0 or city_expenses > 0").select("city_code", "month").distinct()
    following = F.lead("month").over(Window.partitionBy("city_code").orderBy("month"))
    runs = paid.withColumn("next_paid", following).withColumn("end", F.coalesce(F.col("next_paid") - 1, F.lit(latest).cast("bigint")))
    return runs.where("end > month").select(
        "city_code", month(F.col("month") + 1).alias("first_month"), month(F.col("end")).alias("last_month"),
        (F.col("end") - F.col("month")).cast("int").alias("months"), F.col("next_paid").isNotNull().alias("resumed"),
    )
