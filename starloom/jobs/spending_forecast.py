"""Forecast what each city will spend on welfare in a coming year, and measure the forecast.

A city's spending follows its own trend: a straight line through the logarithms of its
monthly spending, fitted over the latest four years on record and continued.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.plans.staging import stage_payments
from starloom.sinks.tables import read_table, write_table

log = logging.getLogger(__name__)
TREND_MONTHS = 48
LEAST_MONTHS = 12


@dataclass
class SpendingForecast:
    """``rows`` are the stored forecasts.

    ``error`` and ``mean_error`` are the mean errors, as shares of a city's usual month, of the
    forecast and of last year's mean; both are None if no forecast month can be compared yet.
    """

    rows: DataFrame
    error: float | None
    mean_error: float | None


def forecast_months(payments: DataFrame, year: int) -> DataFrame:
    """Twelve rows for each city with a staged payment before ``year``.

    Columns: city_code, year_month, forecast, city_expenses (null where the month has no row)
    and last_year, the city's mean month in the year before (null without rows in it). Rows of
    ``year`` itself are only shown, never learned from. A city with under twelve months of
    spending is expected to go on as in its latest year on record. So that a broken history
    can't run away, no forecast is below half or above twice that level.
    """
    month = F.floor(F.col("year_month") / 100) * 12 + F.col("year_month") % 100 - (12 * year + 1)
    early, spent = F.col("month") < 0, F.col("city_expenses")
    latest = F.max(F.when(early, F.col("month"))).over(Window.partitionBy("city_code"))
    known = payments.where(F.col("year_month") < 100 * (year + 1)).select("city_code", "city_expenses", month.alias("month"))
    since = F.col("month") - F.col("latest")
    learned = F.when(early & (since > -TREND_MONTHS) & (spent > 0), F.ln(F.when(spent > 0, spent)))
    cities = known.withColumn("latest", latest).where("latest is not null").groupBy("city_code").agg(
        F.greatest(F.avg(F.when(early & (since > -12), spent)), F.lit(0.0)).alias("level"),
        F.count(learned).alias("months"),
        F.regr_slope(learned, F.col("month")).alias("slope"),
        F.regr_intercept(learned, F.col("month")).alias("start"),
        F.avg(F.when(F.col("month").between(-12, -1), spent)).alias("last_year"),
        F.map_from_entries(F.collect_list(F.when(~early, F.struct("month", "city_expenses")))).alias("actual"),
    )
    trend = F.exp(F.col("start") + F.col("slope") * F.col("month"))
    bounded = F.greatest(F.least(trend, 2 * F.col("level")), F.col("level") / 2)
    return cities.withColumn("month", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(11).cast("bigint")))).select(
        "city_code", (F.col("month") + (100 * year + 1)).cast("int").alias("year_month"),
        F.when(F.col("months") >= LEAST_MONTHS, bounded).otherwise(F.col("level")).alias("forecast"),
        F.try_element_at("actual", F.col("month")).alias("city_expenses"), "last_year",
    )


def forecast_spending(spark: SparkSession, raw_payments: DataFrame, path: str, year: int = 2019) -> SpendingForecast:
    """Write the forecast table of ``year`` to ``path`` and report its error beside that of last year's mean."""
    rows = forecast_months(stage_payments(raw_payments).rows, year)
    write_table(rows, path)
    stored = read_table(spark, path, rows.schema)

    def miss(expected: str):
        return F.avg(F.abs(F.col(expected) - F.col("city_expenses")) / F.col("last_year"))

    error, mean_error = stored.where("last_year > 0 and city_expenses is not null").agg(miss("forecast"), miss("last_year")).first()
    log.info("spending forecast of %d: mean error %s, with last year's mean %s", year, error, mean_error)
    return SpendingForecast(stored.drop("last_year"), error, mean_error)
