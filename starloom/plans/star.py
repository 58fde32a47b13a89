"""The listening star: play facts, user and time dimensions, and star queries.

Catalog matching comes in the variants the loaders need:

* exact match through :func:`song_match_keys` (one hit or nulls, never
  changes the row count) for :func:`fact_plays`;
* whole-second match against every catalog record (fans out, unmatched
  plays kept once) for :func:`fact_plays_sequential` and
  :func:`fact_plays_hashed`;
* title plus artist name through the artist id (inner) for
  :func:`fact_plays_matched`.

Join algorithms are left to Spark: a catalog side below
``spark.sql.autoBroadcastJoinThreshold`` (a size Spark measures) is
broadcast, a larger one is shuffled, and AQE revises the choice at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import calendar_columns, md5_key, play_key, round_half_away
from starloom.functions.keys import SECOND_FORMAT
from starloom.operators.merge import upsert_columns
from starloom.operators.sequence import sequential_key
from starloom.plans.catalog import dim_artists, dim_songs, song_match_keys
from starloom.plans.plays import distinct_actions, play_lines, plays, user_plays

FACT_COLUMNS = [
    "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
    "session_id", "item_in_session", "location", "user_agent", "year", "month",
]
FANOUT_COLUMNS = [
    "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
    "session_id", "location", "user_agent",
]
PLAY_ORDER = ["ts", "session_id", "item_in_session"]
USER_COLUMNS = ["first_name", "last_name", "gender"]


def match_exact(play_rows: DataFrame, match_keys: DataFrame) -> DataFrame:
    """Left-join plays to the match keys on exact title, artist name and duration."""
    keys = match_keys.select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"),
        F.col("duration").alias("length"), "song_id", "artist_id",
    )
    return play_rows.join(keys, ["song", "artist", "length"], "left")


def matched_plays(raw_log: DataFrame, records: DataFrame) -> DataFrame:
    """All plays in time order, each once, with song and artist ids where the catalog matches exactly.

    Lines get their ids before repeats are dropped. The shuffle that brings repeats together is
    then the last one, and its order serves tables written by month.
    """
    lines = play_lines(raw_log)
    matched = match_exact(lines, song_match_keys(records)).select(*lines.columns, "song_id", "artist_id")
    return distinct_actions(matched, in_time_order=True)


def star_plays(raw_log: DataFrame, records: DataFrame) -> DataFrame:
    """:func:`matched_plays` with only the columns that songplays, users and time are made of."""
    fact = [c for c in FACT_COLUMNS if c not in ("songplay_id", "year", "month")]
    return matched_plays(raw_log, records).select("ts", *fact, *USER_COLUMNS)


def fact_plays(raw_log: DataFrame, records: DataFrame) -> DataFrame:
    """Exactly one row per play in time order, with song and artist ids where the catalog matches exactly."""
    return fact_from_matches(matched_plays(raw_log, records))


def fact_from_matches(joined: DataFrame, *more: str | Column) -> DataFrame:
    """Fact rows (hashed play key, year and month) from plays carrying song and artist ids; ``more`` columns may follow."""
    return joined.select(
        play_key(F.col("session_id"), F.col("item_in_session"), F.col("start_time")).alias("songplay_id"),
        "start_time", "user_id", "level", "song_id", "artist_id", "session_id",
        "item_in_session", "location", "user_agent",
        F.year("start_time").alias("year"), F.month("start_time").alias("month"), *more,
    )


def match_whole_seconds(play_rows: DataFrame, records: DataFrame) -> DataFrame:
    """Left-join plays to every catalog record equal in title and artist name and
    in duration rounded to whole seconds. Fans out; unmatched plays stay once."""
    catalog = records.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull()).select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"),
        round_half_away(F.col("duration")).alias("_secs"), "song_id", "artist_id",
    )
    rows = play_rows.withColumn("_secs", round_half_away(F.col("length")))
    return rows.join(catalog, ["song", "artist", "_secs"], "left").drop("_secs")


def fact_plays_sequential(raw_log: DataFrame, records: DataFrame) -> DataFrame:
    """One row per play and whole-second catalog hit, keyed 0 ... n-1 without gaps."""
    return sequential_fact_from_plays(plays(raw_log), records)


def sequential_fact_from_plays(play_rows: DataFrame, records: DataFrame) -> DataFrame:
    rows = match_whole_seconds(play_rows, records).select(*FANOUT_COLUMNS[1:])
    return sequential_key(rows, "songplay_id", start=0)


def fact_plays_hashed(raw_log: DataFrame, records: DataFrame) -> DataFrame:
    """The whole-second fan-out rows keyed by MD5 of session id and start second (repeats kept)."""
    return hashed_fact_from_plays(plays(raw_log), records)


def hashed_fact_from_plays(play_rows: DataFrame, records: DataFrame) -> DataFrame:
    rows = match_whole_seconds(play_rows, records)
    key = md5_key(F.col("session_id"), F.date_format("start_time", SECOND_FORMAT))
    return rows.select(key.alias("songplay_id"), *FANOUT_COLUMNS[1:])


def fact_plays_matched(raw_log: DataFrame, records: DataFrame) -> DataFrame:
    """Only plays whose title and artist name match a catalog song of that artist.

    Songs are joined to artists first (by id), then plays to that on both
    names; a play matching two song ids gives two rows. ``location`` is the
    listener's and ``artist_location`` the artist's.
    """
    return matched_fact_from_plays(plays(raw_log), dim_songs(records), dim_artists(records))


def matched_fact_from_plays(play_rows: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    catalog = songs.join(artists, "artist_id").select(
        F.col("title").alias("song"), F.col("name").alias("artist"), "song_id", "artist_id",
        F.col("location").alias("artist_location"),
    )
    joined = play_rows.join(catalog, ["song", "artist"], "inner")
    return joined.select(
        "start_time", "user_id", "level", "song_id", "artist_id", "session_id",
        "item_in_session", "location", "artist_location", "user_agent",
        F.year("start_time").alias("year"), F.month("start_time").alias("month"),
    )


def dim_users_current(raw_log: DataFrame) -> DataFrame:
    """One row per user: names from the first play, level from the last (a later null wins)."""
    return users_current_from_plays(user_plays(raw_log))


def users_current_from_plays(play_rows: DataFrame) -> DataFrame:
    merged = upsert_columns(
        None, play_rows.where(F.col("user_id").isNotNull()), ["user_id"], PLAY_ORDER,
        kept=USER_COLUMNS, updated=["level"],
    )
    return merged.select("user_id", "first_name", "last_name", "gender", "level")


def dim_users_distinct(raw_log: DataFrame) -> DataFrame:
    """Distinct (user, names, gender, level) combinations among plays."""
    return users_distinct_from_plays(plays(raw_log))


def users_distinct_from_plays(play_rows: DataFrame) -> DataFrame:
    users = play_rows.where(F.col("user_id").isNotNull())
    return users.select("user_id", "first_name", "last_name", "gender", "level").distinct()


def time_rows(start_times: DataFrame, monday_first: bool = False) -> DataFrame:
    """Calendar attributes of each distinct ``start_time``; weekdays count from Sunday, or from Monday if asked for."""
    distinct = start_times.select("start_time").where(F.col("start_time").isNotNull()).distinct()
    cal = calendar_columns(F.col("start_time"), monday_first)
    return distinct.select("start_time", *[cal[c].alias(c) for c in ("hour", "day", "week", "month", "year", "weekday")])


def dim_time(raw_log: DataFrame) -> DataFrame:
    """Calendar attributes of every distinct play second."""
    return time_rows(plays(raw_log))


def dim_time_from_fact(raw_log: DataFrame, records: DataFrame) -> DataFrame:
    """The time dimension taken from the hashed fact's start times."""
    return time_rows(fact_plays_hashed(raw_log, records))


def star_query(raw_log: DataFrame, records: DataFrame) -> DataFrame:
    """Plays and distinct listeners by artist name and current level, starting from the fact.

    Plays are counted per artist and user before they meet the dimensions in their
    one-row-per-key forms, so no play counts twice and joins see few rows.
    """
    matched = match_exact(plays(raw_log), song_match_keys(records))
    pairs = matched.groupBy("artist_id", "user_id").agg(F.count(F.lit(1)).alias("_plays"))
    levels = dim_users_current(raw_log).select("user_id", "level")
    artists = dim_artists(records).select("artist_id", F.col("name").alias("artist_name"))
    joined = pairs.join(artists, "artist_id", "left").join(levels, "user_id", "left")
    return joined.groupBy("artist_name", "level").agg(
        F.sum("_plays").alias("plays"), F.count_distinct("user_id").alias("listeners")
    )


def preview_songplays(raw_log: DataFrame, records: DataFrame, rows: int = 5) -> DataFrame:
    """The ``rows`` facts with the smallest songplay_id: a repeatable preview."""
    return fact_plays(raw_log, records).orderBy("songplay_id").limit(rows)


def catalog_match_rate(raw_log: DataFrame, records: DataFrame) -> DataFrame:
    """Per UTC day: plays, plays matched exactly, plays matched on whole seconds, exact rate.

    Both match tests join against key tables that are unique per key (the
    exact match keys, and the distinct whole-second keys), so the play count
    never fans out.
    """
    exact = match_exact(plays(raw_log), song_match_keys(records))
    rounded_keys = records.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull()).select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"),
        round_half_away(F.col("duration")).alias("_secs"),
    ).distinct().withColumn("_rounded", F.lit(True))
    flagged = exact.withColumn("_secs", round_half_away(F.col("length"))).join(
        rounded_keys, ["song", "artist", "_secs"], "left"
    )
    out = flagged.groupBy(F.to_date("start_time").alias("play_date")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("song_id").isNotNull()).alias("exact_matched"),
        F.count_if(F.col("_rounded").isNotNull()).alias("rounded_matched"),
    )
    return out.withColumn("exact_rate", F.col("exact_matched") / F.col("plays"))


def title_match_ambiguity(raw_log: DataFrame, records: DataFrame) -> DataFrame:
    """Per played title: plays, catalog song ids and artist ids with that exact title, and
    the rows a title-only join would produce, computed without running that join."""
    per_title = plays(raw_log).where(F.col("song").isNotNull()).groupBy("song").agg(
        F.count(F.lit(1)).alias("plays")
    )
    catalog = records.where(F.col("title").isNotNull()).groupBy(F.col("title").alias("song")).agg(
        F.count_distinct("song_id").alias("song_ids"), F.count_distinct("artist_id").alias("artist_ids")
    )
    out = per_title.join(catalog, "song", "left").fillna(0, ["song_ids", "artist_ids"])
    return out.select(
        "song", "plays", "song_ids", "artist_ids", (F.col("plays") * F.col("song_ids")).alias("title_only_rows")
    )
