"""Song catalog: song and artist dimensions, match keys and catalog audits.

Catalog records arrive one (sometimes two) per file, and a song id can be
re-delivered with a changed attribute. "First record" means smallest
``(source_file, line_no)``, so a rerun or a later delivery never changes a
dimension row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.merge import first_per_key

RECORD_ORDER = ["source_file", "line_no"]
RECORD_FIELDS = [
    "num_songs", "artist_id", "artist_latitude", "artist_longitude", "artist_location",
    "artist_name", "song_id", "title", "duration", "year",
]


def dim_songs(records: DataFrame, every_version: bool = False) -> DataFrame:
    """One row per song id with the values of its first record, or each distinct version of a song."""
    songs = records.select("song_id", "title", "artist_id", "year", "duration", *RECORD_ORDER)
    first = songs if every_version else first_per_key(songs, ["song_id"], RECORD_ORDER)
    rows = first.select(
        "song_id", "title", "artist_id", F.col("year").cast("int"), F.col("duration").cast("double")
    )
    return rows.distinct() if every_version else rows


def dim_artists(records: DataFrame, every_version: bool = False) -> DataFrame:
    """One row per artist id with the attributes of its record smallest by (song_id, file, line), or each distinct version."""
    artists = records.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
        "song_id", *RECORD_ORDER,
    )
    first = artists if every_version else first_per_key(artists, ["artist_id"], ["song_id", *RECORD_ORDER])
    rows = first.select("artist_id", "name", "location", "latitude", "longitude")
    return rows.distinct() if every_version else rows


def song_match_keys(records: DataFrame) -> DataFrame:
    """The one (song_id, artist_id) a play with a given title, artist name and duration resolves to.

    Exact comparison on all three; the smallest pair wins and ``candidates``
    counts the distinct pairs (a reissue under a second song id gives 2).
    """
    key = ["title", "artist_name", "duration"]
    pair = F.struct("song_id", "artist_id")
    return (
        records.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull() & F.col("duration").isNotNull())
        .groupBy(*key)
        .agg(F.min(pair).alias("_p"), F.count_distinct(pair).alias("candidates"))
        .select(*key, F.col("_p.song_id").alias("song_id"), F.col("_p.artist_id").alias("artist_id"), "candidates")
    )


def first_record_per_file(records: DataFrame) -> DataFrame:
    """Only the first record (smallest ``line_no``) of each catalog file."""
    first = first_per_key(records.select("source_file", "line_no", *RECORD_FIELDS), ["source_file"], ["line_no"])
    return first.select("source_file", *RECORD_FIELDS)


def catalog_by_decade(records: DataFrame) -> DataFrame:
    """Songs, artists and mean duration per release decade (null decade for year 0)."""
    songs = dim_songs(records)
    decade = F.when(F.col("year") != 0, F.floor(F.col("year") / 10) * 10).cast("int")
    return songs.groupBy(decade.alias("decade")).agg(
        F.count(F.lit(1)).alias("songs"),
        F.count_distinct("artist_id").alias("artists"),
        F.avg("duration").alias("mean_duration"),
    )


def artist_catalog_conflicts(records: DataFrame) -> DataFrame:
    """Artists whose records disagree on name, location or coordinates.

    Distinct counts treat null as a value of its own, by counting distinct
    structs (a struct of nulls is itself not null).
    """
    attrs = F.struct("artist_name", "artist_location", "artist_latitude", "artist_longitude")
    coords = F.struct("artist_latitude", "artist_longitude")
    loc = F.struct("artist_location")
    out = records.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(attrs).alias("variants"),
        F.count_distinct(loc).alias("locations"),
        F.count_distinct(coords).alias("coordinates"),
    )
    return out.where(F.col("variants") > 1)


def song_catalog_duplicates(records: DataFrame) -> DataFrame:
    """Song ids delivered in more than one record, and how their records differ."""
    folded = F.lower(F.regexp_replace("title", r"^\s+|\s+$", ""))
    out = records.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("source_file").alias("files"),
        F.count_distinct("title").alias("titles"),
        F.count_distinct("year").alias("years"),
        (F.count_distinct(folded) <= 1).alias("case_space_only"),
        (F.min("duration") == F.max("duration")).alias("same_duration"),
    )
    return out.where(F.col("records") > 1)
