"""A star whose song catalog arrives late: each delivery completes songs, artists and stored plays.

The tables are live tables (see :mod:`starloom.sinks.live`), so readers see all of a delivery
or nothing of it. Every merge keeps the smallest of what is stored and what arrives. The tables
therefore equal one load of everything delivered so far, whatever the deliveries' limits, and a
delivery that is loaded twice changes nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions import md5_key, play_key
from starloom.operators.merge import first_per_key
from starloom.plans import star
from starloom.plans.catalog import RECORD_ORDER, dim_artists, dim_songs, song_match_keys
from starloom.plans.plays import ACTION_KEY, PLAY_PAGE, first_lines, play_lines
from starloom.schemas import SONG_FILE_RAW, SONGPLAYS
from starloom.session import written_once
from starloom.sinks.live import LiveTables, partition_of

log = logging.getLogger(__name__)
IDS = ["song_id", "artist_id"]
#: Stored plays, with digests of the song names under which each was delivered: its lines may differ in them.
NAMED_PLAYS = T.StructType([
    *SONGPLAYS.fields, T.StructField("name", T.BinaryType()), T.StructField("other_names", T.ArrayType(T.BinaryType())),
])
PLAYS_PER_BUCKET = 200_000
#: What the key of a play is made of.
PLAY = ["session_id", "item_in_session", "start_time"]
RECORDS = T.StructType([
    *SONG_FILE_RAW.fields, T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType()),
])
#: What is kept of the catalog record that each song or artist takes its values from.
SONG_RECORDS = T.StructType([RECORDS[c] for c in ("song_id", "title", "artist_id", "year", "duration", *RECORD_ORDER)])
ARTIST_RECORDS = T.StructType([
    RECORDS[c] for c in ("artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude", "song_id", *RECORD_ORDER)
])


def _name(title: str, artist: str, seconds: str) -> Column:
    """Digest of a title, artist name and length; null if one of them is. Adding zero makes -0.0 equal 0.0."""
    named = F.col(title).isNotNull() & F.col(artist).isNotNull() & F.col(seconds).isNotNull()
    return F.when(named, F.unhex(md5_key(F.length(title), F.col(title), F.col(artist), F.col(seconds) + 0.0, sep="|")))


def store_plays(spark: SparkSession, root: str, raw_log: DataFrame, plays_per_bucket: int = PLAYS_PER_BUCKET) -> None:
    """Store all plays of the log without song and artist ids, in place of what is under ``root``.

    Plays lie in buckets of their song's name, so a delivery finds its plays without moving any.
    Those without a name are spread by their own key, which no song has.
    """
    lines = play_lines(raw_log)
    buckets = 1 + raw_log.where(F.col("page") == PLAY_PAGE).count() // plays_per_bucket
    own_key = F.unhex(play_key(F.col("session_id"), F.col("item_in_session"), F.col("start_time")))
    named = lines.withColumn("name", F.coalesce(_name("song", "artist", "length"), own_key)).drop("song", "artist", "length")
    name = F.xxhash64("name")
    renamed = named.groupBy(F.xxhash64(*PLAY)).agg(F.min(name).alias("first"), F.max(name).alias("last")).where("first < last")
    if renamed.isEmpty():
        found = first_lines(named.repartition(buckets, "name"), ["name", *ACTION_KEY]).withColumn("other_names", F.lit(None))
    else:
        names = F.array_sort(F.collect_set("name").over(Window.partitionBy(*PLAY)))
        found = first_lines(named.repartition(*PLAY[:2]).withColumn("names", names).drop("name")).select(
            "*", F.col("names")[0].alias("name"), F.when(F.size("names") > 1, F.slice("names", 2, F.size("names"))).alias("other_names"),
        ).repartition(buckets, "name")
    no_ids = {c: F.lit(None).cast("string") for c in IDS}
    facts = star.fact_from_matches(found.withColumns(no_ids), "name", F.col("other_names").cast("array<binary>"))
    with LiveTables(spark, root).change() as change:
        for table in ("songplays", "songs", "artists"):
            change.drop(table)
        change.add_buckets("songplays", facts, "name", buckets, "user_id")


def with_new_ids(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Stored plays with ``ids``: the smallest pair that one of their names matches, if it is better than what they have."""
    matched = stored.join(keys.hint("shuffle_hash"), "name", "left")
    others = stored.where("other_names is not null").select("songplay_id", F.explode("other_names").alias("name"))
    others = others.join(keys, "name").groupBy("songplay_id").agg(F.min("ids").alias("other_ids"))
    if not others.isEmpty():
        matched = matched.join(others, "songplay_id", "left").withColumn("ids", F.least("ids", "other_ids")).drop("other_ids")
    better = F.col("song_id").isNull() | (F.col("ids") < F.struct(*IDS))
    return matched.withColumn("ids", F.when(better, F.col("ids")))


def deliver(spark: SparkSession, root: str, records: DataFrame) -> int:
    """Fold catalog records (whole files) into the stored star; returns how many plays got new ids.

    A play takes the smallest pair of song and artist id that any of its names matches exactly.
    The plays are rewritten only if some get new ids.
    """
    tables = LiveTables(spark, root)
    records = records.select(*(F.col(f.name).cast(f.dataType) for f in RECORDS.fields))
    found = song_match_keys(records).select(_name("title", "artist_name", "duration").alias("name"), F.struct(*IDS).alias("ids"))
    with written_once(found) as keys, tables.change() as change:
        renewed = with_new_ids(tables.read_buckets("songplays", NAMED_PLAYS, "name"), keys)
        count = renewed.where("ids is not null").count()
        if count:
            (folder,) = tables.folders("songplays")
            new = renewed.withColumns({c: F.coalesce(F.col("ids")[c], F.col(c)) for c in IDS})
            change.drop("songplays")
            change.add_buckets("songplays", new.select(NAMED_PLAYS.fieldNames()), "name", int(partition_of(folder)["buckets"]), "user_id")
        for table, kept, key, order in (
            ("songs", SONG_RECORDS, "song_id", RECORD_ORDER), ("artists", ARTIST_RECORDS, "artist_id", ["song_id", *RECORD_ORDER]),
        ):
            merged = first_per_key(tables.read(table, kept).unionByName(records.select(kept.fieldNames())), [key], order)
            change.drop(table)
            change.add(table, merged)
    log.info("a catalog delivery gave %d plays new ids", count)
    return count


def stored_songs(spark: SparkSession, root: str) -> DataFrame:
    """The song dimension as of the last delivery."""
    return dim_songs(LiveTables(spark, root).read("songs", SONG_RECORDS))


def stored_artists(spark: SparkSession, root: str) -> DataFrame:
    """The artist dimension as of the last delivery."""
    return dim_artists(LiveTables(spark, root).read("artists", ARTIST_RECORDS))


def load_with_late_catalog(spark: SparkSession, raw_log: DataFrame, records: DataFrame, root: str, deliveries: int = 4) -> DataFrame:
    """Store all plays, then deliver the catalog in up to ``deliveries`` ranges of files; returns the stored plays."""
    store_plays(spark, root, raw_log)
    files = records.select("source_file").distinct().repartitionByRange(deliveries, "source_file")
    ranges = files.groupBy(F.spark_partition_id().alias("range")).agg(F.max("source_file").alias("last"))
    last = sorted(r.last for r in ranges.collect())
    for after, until in zip([None, *last], last):
        part = records.where(F.col("source_file") <= until)
        deliver(spark, root, part if after is None else part.where(F.col("source_file") > after))
    return LiveTables(spark, root).read("songplays", SONGPLAYS)
