"""Whole jobs over the stored tables: gated replacement, partition reloads, reruns."""

import csv
import datetime as dt
import json
import os
from pathlib import Path

import pytest
from conftest import data_dir
from oracle import diff
from pyspark.sql import functions as F

from starloom.jobs.other_jobs import gated_load, job_benefit_mart, job_query_tables, month_range, reload_period
from starloom.plans.star import fact_plays
from starloom.schemas import LISTEN_CSV_RAW
from starloom.sinks import tables
from starloom.sinks.tables import write_table
from starloom.sources import InputTables
from starloom.sources.files import read_log_json


def _files(path):
    return {str(p.relative_to(path)): (p.stat().st_size, p.stat().st_mtime_ns)
            for p in Path(path).rglob("*.parquet")}


def test_month_range_widens_to_whole_months():
    assert month_range(dt.date(2018, 12, 10), dt.date(2019, 1, 5)) == [(2018, 12), (2019, 1)]
    assert month_range(dt.date(2018, 11, 30), dt.date(2018, 11, 30)) == [(2018, 11)]


def test_reload_period_empties_months_that_have_no_plays_any_more(spark, scratch):
    t = InputTables(spark, data_dir("sf0.001"))
    path = f"{scratch}/songplays"
    write_table(fact_plays(t.listen_log, t.song_files), path, partition_by=("year", "month"))
    november = {k: v for k, v in _files(path).items() if "year=2018/month=11" in k}
    # the log of the test lacks everything from December on
    short = t.listen_log.where(F.col("ts") < 1543622400000)
    left = reload_period(spark, short, t.song_files, path, dt.date(2018, 12, 10), dt.date(2019, 1, 5))
    assert left.count() == 0
    assert {k: v for k, v in _files(path).items() if "year=2018/month=11" in k} == november
    assert spark.read.parquet(path).where("year = 2018 and month = 12").count() == 0


def _raw_trees(scratch, log_lines, song):
    """Lay out made-up raw files: one catalog record and one daily log, in a folder with a blank in its name."""
    logs, songs = Path(scratch) / "my logs+x" / "log_data" / "2018" / "11", Path(scratch) / "songs" / "song_data" / "A"
    logs.mkdir(parents=True)
    songs.mkdir(parents=True)
    (logs / "2018-11-01-events.json").write_text("\n".join(json.dumps(line) for line in log_lines))
    (songs / "TRA.json").write_text(json.dumps(song))
    return str(Path(scratch) / "my logs+x"), str(Path(scratch) / "songs")


# made up for the test
VISIT = {"artist": None, "auth": "Logged In", "firstName": "Ada", "gender": "F", "itemInSession": 0, "lastName": "L",
         "length": None, "level": "free", "location": "X, ST", "method": "GET", "page": "Home", "registration": 1.5e12,
         "sessionId": 1, "song": None, "status": 200, "ts": 1541030400000, "userAgent": "u", "userId": "3"}
SONG = {"num_songs": 1, "artist_id": "AR1", "artist_latitude": None, "artist_longitude": None, "artist_location": "",
        "artist_name": "A", "song_id": "SO1", "title": "T", "duration": 10.5, "year": 0}


def test_source_file_is_decoded(spark, scratch):
    log_root, _ = _raw_trees(scratch, [VISIT], SONG)
    assert [r.source_file for r in read_log_json(spark, log_root).collect()] == ["log_data/2018/11/2018-11-01-events.json"]


# made up for the test
PLAY = VISIT | {"page": "NextSong", "song": "T", "artist": "A", "length": 10.5, "itemInSession": 1}


def test_query_tables_answer_their_lookups(spark, scratch):
    # made-up plays: (user, session, item, artist, song)
    lines = [
        ("77", 5, 0, "A", "S1"), ("77", 5, 1, 'B "x", y', "S2"), ("77", 9, 0, "A", "S1"),
        ("8", 3, 2, "A", "S1"), ("8", 3, 4, "", ""),
    ]
    columns = LISTEN_CSV_RAW.fieldNames()
    Path(f"{scratch}/csv").mkdir()
    with open(f"{scratch}/csv/2018-11-01-events.csv", "w", newline="") as file:
        writer = csv.DictWriter(file, columns, restval="")
        writer.writeheader()
        for user, session, item, artist, song in lines:
            writer.writerow(dict(
                userId=user, sessionId=session, itemInSession=item, artist=artist, song=song, firstName=f"F{user}",
                lastName="L", length="1.5", ts="1.54111E+12",
            ))
    current = spark.catalog.currentDatabase()
    for _ in range(2):
        result = job_query_tables(spark, f"{scratch}/csv", f"{scratch}/out", "starloom_lookups")
        assert result.extract_lines == 4 and result.plays_by_session.count() == 4
        assert [tuple(r) for r in result.song_at_session_item.collect()] == [(3, 2, "A", "S1", 1.5)]
        assert [tuple(r) for r in result.user_session_playlist.collect()] == [
            (0, "A", "S1", "F77", "L"), (1, 'B "x", y', "S2", "F77", "L")
        ]
        assert sorted(tuple(r) for r in result.song_listeners.collect()) == [(8, "F8", "L"), (77, "F77", "L")]
        assert spark.catalog.currentDatabase() == current
