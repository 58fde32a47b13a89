"""Wide-table job, welfare mart job, gated load and period reload."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import in_months
from starloom.operators import quality as q
from starloom.operators.layout import read_lookup, write_lookup_table
from starloom.operators.sequence import sequential_key
from starloom.plans import catalog as cat
from starloom.plans import lookups, star
from starloom.plans.plays import play_lines
from starloom.plans.staging import stage_breakdown, stage_payments
from starloom.schemas import BENEFIT_COUNTS
from starloom.session import path_exists, written_once
from starloom.sinks import tables as sink
from starloom.sinks.versions import next_version, serve
from starloom.sources import files

log = logging.getLogger(__name__)


# ------------------------------------------------------------------ wide-table job
@dataclass
class QueryTablesResult:
    plays_by_session: DataFrame
    extract_lines: int
    song_at_session_item: DataFrame
    user_session_playlist: DataFrame
    song_listeners: DataFrame


def job_query_tables(
    spark: SparkSession, csv_root: str, out_root: str, namespace: str = "listening",
    user_id: int = 77,
) -> QueryTablesResult:
    """Daily CSV files to a quoted CSV extract, three lookup tables and their default answers.

    Each table is laid out by its lookup key (key ranges, sorted
    files), registered in ``namespace`` (created if absent), and each answer
    reads the files whose range has its key. A second run replaces the same tables.
    """
    out = out_root.rstrip("/")
    raw = files.read_events_csv(spark, csv_root)
    sink.write_csv_quoted(lookups.listening_extract(raw), f"{out}/extract_csv")
    extract_lines = spark.read.option("header", True).csv(f"{out}/extract_csv").count()
    log.info("listening extract: %d lines without the header", extract_lines)

    layouts = {
        "plays_by_session": (lookups.plays_by_session(raw), ["session_id", "item_in_session"]),
        "plays_by_user": (lookups.plays_by_user(raw), ["user_id", "session_id", "item_in_session"]),
        "listeners_by_song": (lookups.listeners_by_song(raw), ["song", "user_id"]),
    }
    sink.reset_namespace(spark, namespace, f"{out}/{namespace}.db", use=False)
    for name, (table, sort_key) in layouts.items():
        path = f"{out}/{name}"
        write_lookup_table(table, path, sort_key)
        spark.sql(f"DROP TABLE IF EXISTS {namespace}.{name}")
        spark.catalog.createTable(f"{namespace}.{name}", path=path, source="parquet")

    by_session = spark.read.parquet(f"{out}/plays_by_session")
    first = by_session.agg(F.min(F.struct("session_id", "item_in_session")).alias("k")).first()["k"]
    position = (
        read_lookup(spark, f"{out}/plays_by_session",
                    {"session_id": first["session_id"], "item_in_session": first["item_in_session"]})
        .select("session_id", "item_in_session", "artist_name", "song", "song_length")
        if first is not None else by_session.limit(0)
    )
    user_rows = read_lookup(spark, f"{out}/plays_by_user", {"user_id": user_id})
    session = user_rows.agg(F.min("session_id")).first()[0]
    playlist = user_rows.where(F.col("session_id") == session).select(
        "item_in_session", "artist_name", "song", "first_name", "last_name"
    ).orderBy("item_in_session")
    top = lookups.most_played_song(raw).first()["song"]
    listeners = read_lookup(spark, f"{out}/listeners_by_song", {"song": top}).select(
        "user_id", "first_name", "last_name"
    )
    return QueryTablesResult(by_session, extract_lines, position, playlist, listeners)


# ------------------------------------------------------------------ welfare mart job
def job_benefit_mart(
    spark: SparkSession, raw_payments: DataFrame, raw_breakdown: DataFrame, out_root: str
) -> DataFrame:
    """Validate both monthly feeds, quarantine rejected rows, and load one fact and two dimensions.

    The staged rows are checked (required columns, one row per city and
    month, two-letter states) before anything is written to the mart.
    Returns the fact as written; a rerun gives identical tables and keys.
    """
    out = out_root.rstrip("/")
    pay = stage_payments(raw_payments)
    brk = stage_breakdown(raw_breakdown)
    sink.write_table(pay.rows, f"{out}/staged_payments")
    sink.write_table(brk.rows, f"{out}/staged_breakdown")
    sink.write_table(pay.rejects, f"{out}/quarantine_payments")
    sink.write_table(brk.rejects, f"{out}/quarantine_breakdown")
    for feed, staged in (("payments", pay), ("breakdown", brk)):
        read, kept, rejected = staged.counts().first()
        log.info("%s feed: %d rows read, %d city-months kept, %d rows quarantined", feed, read, kept, rejected)
    staged_pay = spark.read.parquet(f"{out}/staged_payments")
    staged_brk = spark.read.parquet(f"{out}/staged_breakdown")
    key = ["city_code", "year_month"]
    q.raise_on_failure(q.union_all([
        q.check_not_null(staged_pay, "staged_payments", staged_pay.columns),
        q.check_unique_key(staged_pay, "staged_payments", key),
        q.check_not_null(staged_brk, "staged_breakdown", staged_brk.columns),
        q.check_unique_key(staged_brk, "staged_breakdown", key),
        q.check_exact_length(staged_brk, "staged_breakdown", ["state_iso"], 2),
    ]))
    fact = sequential_key(staged_pay.select(*key), "benefit_key", order_by=["year_month", "city_code"], start=1)
    sink.write_table(fact.select("benefit_key", *key), f"{out}/fact_benefit")
    sink.write_table(staged_pay.select(*key, "family_count", "city_expenses"), f"{out}/dim_value_description")
    sink.write_table(staged_brk.select(*key, "state_iso", *BENEFIT_COUNTS), f"{out}/dim_benefit_amount")
    return spark.read.parquet(f"{out}/fact_benefit")


# ------------------------------------------------------------------ gated load
def gated_load(spark: SparkSession, raw_log: DataFrame, records: DataFrame, served_root: str) -> DataFrame:
    """Build the star beside the served one, check it, and serve it only if all checks pass.

    Checks per candidate: it has rows, its key has no nulls, and no key
    repeats. All five tables change in one step (see :mod:`starloom.sinks.versions`;
    ``served`` gives their folder). On any failure the served tables are left exactly
    as they were; a failed check raises :class:`QualityCheckError` and leaves the
    refused tables for inspection. Returns the check rows.
    """
    version = next_version(spark, served_root)
    with written_once(star.star_plays(raw_log, records)) as play_rows:
        candidates = _star_candidates(play_rows, records)
        for name, (df, _) in candidates.items():
            sink.write_table(df, f"{version}/{name}")
        staged = {name: sink.read_table(spark, f"{version}/{name}", df.schema) for name, (df, _) in candidates.items()}
    results = q.union_all(
        [q.check_non_empty(staged)]
        + [q.check_not_null(staged[n], n, key) for n, (_, key) in candidates.items()]
        + [q.check_unique_key(staged[n], n, key) for n, (_, key) in candidates.items()]
    )
    results = spark.createDataFrame(results.collect(), results.schema)
    q.raise_on_failure(results)
    serve(spark, version)
    return results


def _star_candidates(play_rows: DataFrame, records: DataFrame) -> dict[str, tuple[DataFrame, list[str]]]:
    """The five star tables and their keys; ``play_rows`` carry their song and artist ids."""
    return {
        "songplays": (star.fact_from_matches(play_rows), ["songplay_id"]),
        "users": (star.users_current_from_plays(play_rows), ["user_id"]),
        "songs": (cat.dim_songs(records), ["song_id"]),
        "artists": (cat.dim_artists(records), ["artist_id"]),
        "time": (star.time_rows(play_rows), ["start_time"]),
    }


# ------------------------------------------------------------------ period reload
def month_range(start: dt.date, end: dt.date) -> list[tuple[int, int]]:
    """(year, month) of every month touched by ``[start, end]``."""
    months, y, m = [], start.year, start.month
    while (y, m) <= (end.year, end.month):
        months.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return months


def reload_period(
    spark: SparkSession, raw_log: DataFrame, records: DataFrame, table_path: str,
    start: dt.date = dt.date(2018, 12, 10), end: dt.date = dt.date(2019, 1, 5),
) -> DataFrame:
    """Replace the (year, month) partitions of songplays touched by ``[start, end]``.

    The range widens to whole months. The new rows are the fact rows whose
    start time falls in those months, from the whole log whatever file they
    arrived in; the ``ts`` range filter reaches the Parquet scan. Other
    partitions keep their files. Returns the rows of the reloaded months.
    """
    months = month_range(start, end)
    first = dt.datetime(months[0][0], months[0][1], 1, tzinfo=dt.timezone.utc)
    last_y, last_m = months[-1]
    after = dt.datetime(last_y + (last_m == 12), 1 if last_m == 12 else last_m + 1, 1, tzinfo=dt.timezone.utc)
    lo, hi = int(first.timestamp() * 1000), int(after.timestamp() * 1000)
    window = raw_log.where((F.col("ts") >= lo) & (F.col("ts") < hi))
    fact = star.fact_plays(window, records)
    sink.overwrite_partitions(fact, table_path, ["year", "month"], cluster=False)
    start_time = F.timestamp_millis("ts")
    filled = {tuple(r) for r in play_lines(window).select(F.year(start_time), F.month(start_time)).distinct().collect()}
    for y, m in months:
        emptied = f"{table_path.rstrip('/')}/year={y}/month={m}"
        if (y, m) not in filled and path_exists(spark, emptied):
            sink.write_table(fact.drop("year", "month").limit(0), emptied)
    return sink.read_table(spark, table_path, fact.schema).where(in_months(months)).select(*fact.columns)
