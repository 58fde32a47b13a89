"""Thumbs, skips, open sessions and missed payments, against reference SQL and worked cases."""

import pytest
from conftest import data_dir
from oracle import diff, reference_sql

from starloom import entrypoints as ep
from starloom.plans.listening import peak_concurrent_sessions
from starloom.plans.welfare import payment_interruptions
from starloom.schemas import CITY_PAYMENTS


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("query", [ep.song_thumbs, ep.song_skip_rate, ep.peak_concurrent_sessions, ep.payment_interruptions])
def test_matches_reference_sql(spark, query, folder):
    root = data_dir(folder)
    assert diff(query(spark, root), reference_sql(query.__name__), root) is None


def test_sessions_past_midnight_count_on_both_dates(spark):
    day = 86_400_000
    log = spark.createDataFrame([(1, day - 5), (1, day + 5), (2, day + 5), (3, day + 6), (3, 3 * day)], "sessionId long, ts long")
    got = [(str(r.date), r.sessions, r.peak_sessions, r.peak_at.microsecond) for r in peak_concurrent_sessions(log).orderBy("date").collect()]
    assert got == [("1970-01-01", 1, 1, 995000), ("1970-01-02", 3, 2, 5000), ("1970-01-03", 1, 1, 0), ("1970-01-04", 1, 1, 0)]


def test_interruptions_run_over_calendar_months(spark):
    rows = [(1, 201810, 5, 0), (1, 201812, 0, None), (1, 201903, 0, 7), (2, 201902, 0, 0), (2, 201813, 9, 9), (3, 201903, 1, 1), (3, 201904, None, 0)]
    got = sorted(tuple(r) for r in payment_interruptions(spark.createDataFrame(rows, CITY_PAYMENTS)).collect())
    assert got == [(1, 201811, 201902, 4, True), (1, 201904, 201904, 1, False), (3, 201904, 201904, 1, False)]
    assert payment_interruptions(spark.createDataFrame([], CITY_PAYMENTS)).collect() == []
