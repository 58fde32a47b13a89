"""One function per named query: ``fn(spark, root) -> DataFrame``.

``root`` is a folder holding the raw feeds as Parquet tables (see
:class:`starloom.sources.InputTables`). Each function reads whole tables and
returns the lazily planned result; nothing is collected. Staged feeds, dimensions
and facts are written as tables in the shared checkpoint folder first, rejected rows
beside them, and returned as read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs import catalog_delivery, monthly_benefits, other_jobs, spending_forecast, stored_star
from starloom.operators import quality
from starloom.operators.layout import write_lookup_table
from starloom.operators.quality import raise_on_failure
from starloom.plans import (
    catalog, checks, churn, listeners, listening, lookups, profiling, sketches, songs, star, staging, welfare,
)
from starloom.session import scratch_path
from starloom.sinks.tables import read_table, write_csv_quoted, write_table
from starloom.sources import InputTables
from starloom.sources.files import read_quoted_csv


log = logging.getLogger(__name__)


def _t(spark: SparkSession, root: str) -> InputTables:
    return InputTables(spark, root)


def _written(df: DataFrame, name: str, partition_by: tuple[str, ...] = (), cluster: bool | str = True) -> DataFrame:
    """Write a table to a fresh folder and return it as read back."""
    path = scratch_path(df.sparkSession, name)
    write_table(df, path, partition_by=partition_by, cluster=cluster)
    return read_table(df.sparkSession, path, df.schema)


def _songs_written(songs: DataFrame, name: str) -> DataFrame:
    """Write songs as one table, then partitioned by year and artist; return the former.

    Most of those partitions hold a single song, so reading them back would open a file for nearly every song.
    """
    rows, path = _written(songs, name), scratch_path(songs.sparkSession, f"{name}-by-artist")
    write_table(rows, path, partition_by=("year", "artist_id"), cluster="hash")
    log.info("%s: partitioned by year and artist in %s", name, path)
    return rows


def write_staged(feed: staging.Staged, name: str) -> DataFrame:
    """Write a feed's rejected rows with their reasons, then its staged rows; report the counts and return the latter."""
    rejects, rows = _written(feed.rejects, f"{name}-rejects"), _written(feed.rows, name)
    read, kept, rejected = staging.Staged(rows, rejects, feed.source).counts().first()
    log.info("%s: %d rows read, %d kept, %d rejected", name, read, kept, rejected)
    return rows


def _by_key(df: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """Write a lookup table laid out by its key to a fresh folder and return it as read back."""
    path = scratch_path(df.sparkSession, name)
    write_lookup_table(df, path, keys)
    return read_table(df.sparkSession, path, df.schema)


def _checked(df: DataFrame, name: str, two_letters: tuple[str, ...] = ()) -> DataFrame:
    """Write a welfare dimension; raise if it lacks values, repeats a city-month or has states not of two letters."""
    table = _written(df, name)
    raise_on_failure(quality.union_all([
        quality.check_not_null(table, name, table.columns), quality.check_unique_key(table, name, welfare.MONTH_KEY),
        *([quality.check_exact_length(table, name, list(two_letters), 2)] if two_letters else []),
    ]))
    return table


# ---- staging
def stage_log_events(spark: SparkSession, root: str) -> DataFrame:
    return write_staged(staging.stage_log_events(_t(spark, root).listen_log), "staged-events")


def stage_song_catalog(spark: SparkSession, root: str) -> DataFrame:
    return _written(staging.stage_song_catalog(_t(spark, root).song_files), "staged-songs")


def stage_payments(spark: SparkSession, root: str) -> DataFrame:
    return write_staged(staging.stage_payments(_t(spark, root).city_payments), "staged-payments")


def stage_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return write_staged(staging.stage_breakdown(_t(spark, root).benefit_breakdown), "staged-breakdown")


# ---- catalog
def dim_songs(spark: SparkSession, root: str) -> DataFrame:
    return _songs_written(catalog.dim_songs(_t(spark, root).song_files), "songs")


def dim_artists(spark: SparkSession, root: str) -> DataFrame:
    return _written(catalog.dim_artists(_t(spark, root).song_files), "artists")


def dim_songs_distinct(spark: SparkSession, root: str) -> DataFrame:
    songs = catalog.dim_songs(_t(spark, root).song_files, every_version=True)
    return _songs_written(songs, "songs-distinct")


def dim_artists_distinct(spark: SparkSession, root: str) -> DataFrame:
    return _written(catalog.dim_artists(_t(spark, root).song_files, every_version=True), "artists-distinct")


def song_match_keys(spark: SparkSession, root: str) -> DataFrame:
    return catalog.song_match_keys(_t(spark, root).song_files)


def first_record_per_file(spark: SparkSession, root: str) -> DataFrame:
    return catalog.first_record_per_file(_t(spark, root).song_files)


def catalog_by_decade(spark: SparkSession, root: str) -> DataFrame:
    return catalog.catalog_by_decade(_t(spark, root).song_files)


def artist_catalog_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return catalog.artist_catalog_conflicts(_t(spark, root).song_files)


def song_catalog_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return catalog.song_catalog_duplicates(_t(spark, root).song_files)


# ---- star
def fact_plays(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return _written(star.fact_plays(t.listen_log, t.song_files), "songplays", ("year", "month"), cluster=False)


def fact_plays_sequential(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return star.fact_plays_sequential(t.listen_log, t.song_files)


def fact_plays_hashed(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return _written(star.fact_plays_hashed(t.listen_log, t.song_files), "songplays-hashed")


def fact_plays_matched(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return _written(star.fact_plays_matched(t.listen_log, t.song_files), "songplays-matched", ("year", "month"))


def dim_users_current(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_users_current(_t(spark, root).listen_log)


def dim_users_distinct(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_users_distinct(_t(spark, root).listen_log)


def dim_time(spark: SparkSession, root: str) -> DataFrame:
    return _written(star.dim_time(_t(spark, root).listen_log), "time", ("year", "month"))


def dim_time_from_fact(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return star.dim_time_from_fact(t.listen_log, t.song_files)


def star_query(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return star.star_query(t.listen_log, t.song_files)


def preview_songplays(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return star.preview_songplays(t.listen_log, t.song_files)


def catalog_match_rate(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return star.catalog_match_rate(t.listen_log, t.song_files)


def title_match_ambiguity(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return star.title_match_ambiguity(t.listen_log, t.song_files)


# ---- listening analytics
def plays_by_hour_weekday(spark: SparkSession, root: str) -> DataFrame:
    return listening.plays_by_hour_weekday(_t(spark, root).listen_log)


def top_songs_monthly(spark: SparkSession, root: str) -> DataFrame:
    return listening.top_songs_monthly(_t(spark, root).listen_log)


def top_artists_by_listeners(spark: SparkSession, root: str) -> DataFrame:
    return listening.top_artists_by_listeners(_t(spark, root).listen_log)


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return listening.daily_active_users(_t(spark, root).listen_log)


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    return listening.session_summary(_t(spark, root).listen_log)


def user_level_history(spark: SparkSession, root: str) -> DataFrame:
    return listening.user_level_history(_t(spark, root).listen_log)


def level_changes_monthly(spark: SparkSession, root: str) -> DataFrame:
    return listening.level_changes_monthly(_t(spark, root).listen_log)


def retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return listening.retention_cohorts(_t(spark, root).listen_log)


def plays_by_user_state(spark: SparkSession, root: str) -> DataFrame:
    return listening.plays_by_user_state(_t(spark, root).listen_log)


def plays_by_platform(spark: SparkSession, root: str) -> DataFrame:
    return listening.plays_by_platform(_t(spark, root).listen_log)


def repeat_listens(spark: SparkSession, root: str) -> DataFrame:
    return listening.repeat_listens(_t(spark, root).listen_log)


def page_status_daily(spark: SparkSession, root: str) -> DataFrame:
    return listening.page_status_daily(_t(spark, root).listen_log)


def upgrade_funnel(spark: SparkSession, root: str) -> DataFrame:
    return listening.upgrade_funnel(_t(spark, root).listen_log)


def play_gaps(spark: SparkSession, root: str) -> DataFrame:
    return listening.play_gaps(_t(spark, root).listen_log)


def monthly_listener_churn(spark: SparkSession, root: str) -> DataFrame:
    return listening.monthly_listener_churn(_t(spark, root).listen_log)


def artist_reach_by_state(spark: SparkSession, root: str) -> DataFrame:
    return listening.artist_reach_by_state(_t(spark, root).listen_log)


def session_funnel_pages(spark: SparkSession, root: str) -> DataFrame:
    return listening.session_funnel_pages(_t(spark, root).listen_log)


def approx_daily_listeners(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_daily_listeners(_t(spark, root).listen_log)


def approx_session_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_session_length_quantiles(_t(spark, root).listen_log)


def frequent_songs(spark: SparkSession, root: str) -> DataFrame:
    return sketches.frequent_songs(_t(spark, root).listen_log)


def churn_risk_model(spark: SparkSession, root: str) -> DataFrame:
    return churn.churn_risk_model(_t(spark, root).listen_log)


def listener_favourite_hour(spark: SparkSession, root: str) -> DataFrame:
    return listeners.listener_favourite_hour(_t(spark, root).listen_log)


def listener_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return listeners.listener_lifetime_value(_t(spark, root).listen_log)


def songs_played_together(spark: SparkSession, root: str) -> DataFrame:
    return songs.songs_played_together(_t(spark, root).listen_log)


def job_song_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return songs.recommend_songs(_t(spark, root).listen_log).rows


def missing_catalog_songs(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return songs.missing_catalog_songs(t.listen_log, t.song_files)


def song_thumbs(spark: SparkSession, root: str) -> DataFrame:
    return songs.song_thumbs(_t(spark, root).listen_log)


def song_skip_rate(spark: SparkSession, root: str) -> DataFrame:
    return songs.song_skip_rate(_t(spark, root).listen_log)


def peak_concurrent_sessions(spark: SparkSession, root: str) -> DataFrame:
    return listening.peak_concurrent_sessions(_t(spark, root).listen_log)


# ---- lookup tables
def listening_extract(spark: SparkSession, root: str) -> DataFrame:
    """Write the extract as quoted CSV to a fresh folder and return it as read back."""
    path = scratch_path(spark, "extract")
    write_csv_quoted(lookups.listening_extract(_t(spark, root).listen_csv), path)
    extract = read_quoted_csv(spark, path, lookups.EXTRACT_COLUMNS)
    log.info("listening extract: %d lines without the header", extract.count())
    return extract


def plays_by_session(spark: SparkSession, root: str) -> DataFrame:
    return _by_key(lookups.plays_by_session(_t(spark, root).listen_csv), "plays-by-session", ["session_id", "item_in_session"])


def plays_by_user(spark: SparkSession, root: str) -> DataFrame:
    return _by_key(lookups.plays_by_user(_t(spark, root).listen_csv), "plays-by-user", ["user_id", "session_id", "item_in_session"])


def listeners_by_song(spark: SparkSession, root: str) -> DataFrame:
    return _by_key(lookups.listeners_by_song(_t(spark, root).listen_csv), "listeners-by-song", ["song", "user_id"])


def song_at_session_item(spark: SparkSession, root: str) -> DataFrame:
    return lookups.song_at_session_item(_t(spark, root).listen_csv)


def user_session_playlist(spark: SparkSession, root: str) -> DataFrame:
    return lookups.user_session_playlist(_t(spark, root).listen_csv)


def song_listeners(spark: SparkSession, root: str) -> DataFrame:
    return lookups.song_listeners(_t(spark, root).listen_csv)


# ---- quality and audits
def check_non_empty(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the five star tables; raises naming every empty table."""
    t = _t(spark, root)
    results = checks.check_non_empty(t.listen_log, t.song_files)
    results = spark.createDataFrame(results.collect(), results.schema)
    return raise_on_failure(results)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return checks.check_not_null(t.city_payments, t.benefit_breakdown, t.song_files)


def check_unique_key(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return checks.check_unique_key(t.city_payments, t.benefit_breakdown, t.city_pledges, t.song_files, t.listen_log)


def check_types(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return checks.check_types(t.listen_csv, t.song_files, t.listen_log, t.benefit_breakdown)


def input_profile(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return profiling.input_profile({
        "song_files": t.song_files, "listen_log": t.listen_log, "listen_csv": t.listen_csv,
        "city_payments": t.city_payments, "benefit_breakdown": t.benefit_breakdown,
        "city_pledges": t.city_pledges,
    })


def duplicate_events_report(spark: SparkSession, root: str) -> DataFrame:
    return profiling.duplicate_events_report(_t(spark, root).listen_log)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return profiling.late_arrivals(_t(spark, root).listen_log)


def ingest_manifest(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return profiling.ingest_manifest(t.song_files, t.listen_log)


# ---- welfare mart
def fact_benefit(spark: SparkSession, root: str) -> DataFrame:
    return welfare.fact_benefit(_t(spark, root).city_payments)


def dim_value_description(spark: SparkSession, root: str) -> DataFrame:
    return _checked(welfare.dim_value_description(_t(spark, root).city_payments), "value-description")


def dim_benefit_amount(spark: SparkSession, root: str) -> DataFrame:
    return _checked(welfare.dim_benefit_amount(_t(spark, root).benefit_breakdown), "benefit-amount", ("state_iso",))


def spending_audit(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return welfare.spending_audit(t.city_payments, t.benefit_breakdown, t.city_pledges)


def state_benefit_monthly(spark: SparkSession, root: str) -> DataFrame:
    return welfare.state_benefit_monthly(_t(spark, root).benefit_breakdown)


def city_spend_per_family(spark: SparkSession, root: str) -> DataFrame:
    return welfare.city_spend_per_family(_t(spark, root).city_payments)


def benefit_mix_share(spark: SparkSession, root: str) -> DataFrame:
    return welfare.benefit_mix_share(_t(spark, root).benefit_breakdown)


def payments_without_breakdown(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return welfare.payments_without_breakdown(t.city_payments, t.benefit_breakdown)


def benefit_per_family_state(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return welfare.benefit_per_family_state(t.city_payments, t.benefit_breakdown)


def spending_rollup(spark: SparkSession, root: str) -> DataFrame:
    return welfare.spending_rollup(_t(spark, root).city_payments)


def unusual_spending_months(spark: SparkSession, root: str) -> DataFrame:
    return welfare.unusual_spending_months(_t(spark, root).city_payments)


# ---- jobs over the stored tables (outputs go to a fresh folder under the checkpoint folder)
def job_benefit_mart(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return other_jobs.job_benefit_mart(spark, t.city_payments, t.benefit_breakdown, scratch_path(spark, "benefit-mart"))


def gated_load(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    base = scratch_path(spark, "gated")
    return other_jobs.gated_load(spark, t.listen_log, t.song_files, f"{base}/served")


def reload_period(spark: SparkSession, root: str) -> DataFrame:
    """Load the whole fact partitioned by month, then reload the default period."""
    t = _t(spark, root)
    table = f"{scratch_path(spark, 'reload')}/songplays"
    write_table(star.fact_plays(t.listen_log, t.song_files), table, partition_by=("year", "month"))
    return other_jobs.reload_period(spark, t.listen_log, t.song_files, table)


def job_erase_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Store the star, then remove all listeners who cancelled from it."""
    t = _t(spark, root)
    stored = scratch_path(spark, "star")
    stored_star.store_star(spark, t.listen_log, t.song_files, stored)
    return stored_star.erase_listeners(spark, stored, t.listen_log)


def job_monthly_benefits(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return monthly_benefits.job_monthly_benefits(spark, t.city_payments, t.benefit_breakdown, scratch_path(spark, "benefits"))


def upsert_rows(spark: SparkSession, root: str) -> DataFrame:
    """The latest month of every city, merged month by month."""
    return monthly_benefits.latest_payments(spark, _t(spark, root).city_payments, scratch_path(spark, "latest"))


def insert_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """The stored song list, completed with played songs that the catalog lacks."""
    t = _t(spark, root)
    return stored_star.complete_song_list(spark, scratch_path(spark, "song-list"), t.listen_log, t.song_files)


def payment_interruptions(spark: SparkSession, root: str) -> DataFrame:
    return welfare.payment_interruptions(_t(spark, root).city_payments)


def job_catalog_delivery(spark: SparkSession, root: str) -> DataFrame:
    """The stored plays after the catalog has arrived in several deliveries."""
    t = _t(spark, root)
    loaded = catalog_delivery.load_with_late_catalog(spark, t.listen_log, t.song_files, scratch_path(spark, "late-catalog"))
    return loaded.select("songplay_id", "start_time", "song_id", "artist_id")


def job_spending_forecast(spark: SparkSession, root: str) -> DataFrame:
    return spending_forecast.forecast_spending(spark, _t(spark, root).city_payments, scratch_path(spark, "forecast")).rows
