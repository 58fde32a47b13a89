"""Named quality reports over the raw feeds and the star tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import parse_int, parse_whole_long
from starloom.operators import quality as q
from starloom.plans.catalog import dim_artists, dim_songs
from starloom.plans.star import dim_time, dim_users_current, fact_plays, fact_plays_hashed
from starloom.schemas import BENEFIT_COUNTS


def star_tables(raw_log: DataFrame, records: DataFrame) -> dict[str, DataFrame]:
    """The five star tables under their served names."""
    return {
        "songplays": fact_plays(raw_log, records),
        "users": dim_users_current(raw_log),
        "songs": dim_songs(records),
        "artists": dim_artists(records),
        "time": dim_time(raw_log),
    }


def check_non_empty(raw_log: DataFrame, records: DataFrame) -> DataFrame:
    """Row count of each star table; a table with no rows fails."""
    return q.check_non_empty(star_tables(raw_log, records))


def check_not_null(payments: DataFrame, breakdown: DataFrame, records: DataFrame) -> DataFrame:
    """Nulls in the required columns of the welfare feeds and the catalog."""
    return q.union_all([
        q.check_not_null(payments, "city_payments", ["city_code", "year_month", "family_count", "city_expenses"]),
        q.check_not_null(breakdown, "benefit_breakdown", ["city_code", "state_iso", "year_month", *BENEFIT_COUNTS]),
        q.check_not_null(records, "song_files", ["song_id", "title", "artist_id", "artist_name", "duration"]),
    ])


def check_unique_key(
    payments: DataFrame, breakdown: DataFrame, pledges: DataFrame, records: DataFrame, raw_log: DataFrame
) -> DataFrame:
    """Key values on more than one row, in the raw feeds and the hashed play fact."""
    return q.union_all([
        q.check_unique_key(payments, "city_payments", ["city_code", "year_month"]),
        q.check_unique_key(breakdown, "benefit_breakdown", ["city_code", "year_month"]),
        q.check_unique_key(pledges, "city_pledges", ["city_code", "year"]),
        q.check_unique_key(records, "song_files", ["song_id"]),
        q.check_unique_key(fact_plays_hashed(raw_log, records), "songplays_hashed", ["songplay_id"]),
    ])


def check_types(listen_csv: DataFrame, records: DataFrame, raw_log: DataFrame, breakdown: DataFrame) -> DataFrame:
    """Raw values that will not fit their declared type or length."""
    c = F.col
    return q.union_all([
        q.check_castable(listen_csv, "listen_csv", {
            "itemInSession": parse_int(c("itemInSession")),
            "sessionId": parse_int(c("sessionId")),
            "status": parse_int(c("status")),
            "userId": parse_int(c("userId")),
            "length": c("length").try_cast("double"),
            "ts": parse_whole_long(c("ts")),
            "registration": parse_whole_long(c("registration")),
        }),
        q.check_max_length(records, "song_files", ["title", "artist_name", "artist_location"], 256),
        q.check_max_length(raw_log, "listen_log", ["artist", "song", "location", "userAgent"], 256),
        q.check_exact_length(breakdown, "benefit_breakdown", ["state_iso"], 2),
    ])
