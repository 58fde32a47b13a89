"""A catalog that arrives after the plays, and forecasts that know nothing of the forecast year."""

import pytest
from conftest import data_dir
from oracle import diff

from starloom.jobs.catalog_delivery import load_with_late_catalog
from starloom.jobs.spending_forecast import forecast_months, forecast_spending
from starloom.plans.catalog import dim_artists, dim_songs
from starloom.schemas import CITY_PAYMENTS
from starloom.sources import InputTables


def rows(df):
    return sorted(map(repr, df.collect()))


def test_no_catalog_at_all(spark, scratch):
    t = InputTables(spark, data_dir("sf0.001"))
    stored = load_with_late_catalog(spark, t.listen_log, t.song_files.where("source_file is null"), scratch)
    assert stored.count() > 0 and stored.where("song_id is not null").isEmpty()


@pytest.mark.parametrize("year", [2017, 2018, 2019])
def test_forecasts_beat_last_years_mean(spark, scratch, year):
    found = forecast_spending(spark, InputTables(spark, data_dir("sf0.01")).city_payments, f"{scratch}/forecast", year)
    assert 0 < found.error <= 0.7 * found.mean_error
    assert found.rows.where("forecast is null or forecast < 0 or isnan(forecast)").isEmpty()


def test_the_forecast_year_is_never_learned_from(spark):
    # made-up payments: growth by a hundredth a month, three months only, money that stopped, and a city new in the year
    steady = [(1, 100 * y + m, 1, round(1e6 * 1.01 ** (12 * (y - 2016) + m))) for y in (2016, 2017, 2018) for m in range(1, 13)]
    others = [(2, 201810, 1, 10), (2, 201811, 1, 20), (2, 201812, 1, 60)]
    stopped = [(3, 100 * y + m, 0, 0 if y == 2018 else 500) for y in (2017, 2018) for m in range(1, 13)]
    early = steady + others + stopped
    late = [(1, 201903, 1, 7), (4, 201901, 1, 5), (1, 202001, 1, 9)]
    before, after = (
        {(r.city_code, r.year_month): r for r in forecast_months(spark.createDataFrame(rows, CITY_PAYMENTS), 2019).collect()}
        for rows in (early, early + late)
    )
    assert set(before) == {(c, 201901 + m) for c in (1, 2, 3) for m in range(12)} == set(after)
    assert all(before[k].forecast == after[k].forecast for k in before)
    assert before[1, 201912].forecast == pytest.approx(1e6 * 1.01**48, rel=1e-4)
    assert {before[2, 201901 + m].forecast for m in range(12)} == {30.0} and before[3, 201905].forecast == 0
    assert [(k, r.city_expenses) for k, r in after.items() if r.city_expenses is not None] == [((1, 201903), 7)]


def test_without_payments(spark, scratch):
    found = forecast_spending(spark, spark.createDataFrame([], CITY_PAYMENTS), f"{scratch}/forecast")
    assert found.rows.count() == 0 and found.error is None and found.mean_error is None
