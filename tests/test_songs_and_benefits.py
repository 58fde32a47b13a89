"""Recommendations on later plays, and welfare months that arrive in any order."""

import random

import pytest
from oracle import diff
from starloom.plans.staging import stage_breakdown, stage_payments
from starloom.plans.welfare import unusual_spending_months
from starloom.schemas import CITY_PAYMENTS


def test_spending_is_compared_over_calendar_months(spark):
    # made-up payments of one city: a gap of over a year, and a month without families
    rows = [(1, 201801, 10, 1000), (1, 201812, 10, 1100), (1, 201901, 10, 1300), (1, 202003, 10, 9000), (1, 202004, 0, 5), (1, 202005, 0, 0)]
    got = unusual_spending_months(spark.createDataFrame(rows, CITY_PAYMENTS)).orderBy("year_month").collect()
    assert [(r.year_month, r.spend, r.usual_spend) for r in got] == [(201901, 130.0, 105.0), (202004, None, 900.0)]
    assert got[0].deviation == pytest.approx(130 / 105 - 1) and got[1].deviation is None
