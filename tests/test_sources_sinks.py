"""File readers and table loads on small hand-made files."""

import json
import os
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import types as T

from starloom import entrypoints
from starloom.session import checkpoint_dir
from starloom.sinks.tables import create_table, load_table, reset_namespace
from starloom.sources.files import catalog_parts, read_catalog_json, read_json_by_paths, read_log_period
from starloom.schemas import SONG_FILE_RAW, USERS


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_json_paths_reader_tolerates_missing_keys_and_bad_lines(spark, scratch):
    # made-up log lines for the test, including a malformed one
    _write(f"{scratch}/log_data/2018/11/a.json",
           json.dumps({"userId": "7", "ts": 1541106106796, "song": "Sel"}) + "\n"
           + json.dumps({"ts": 1541106106797, "extra": 1}) + "\n" + "{not json\n")
    _write(f"{scratch}/log_data/2018/11/notes.txt", "ignored")
    df = read_json_by_paths(spark, scratch, [("user_id", "$.userId", "int"), ("ts", "$.ts", "bigint"),
                                             ("song", "$['song']", "string")])
    rows = sorted((tuple(r) for r in df.collect()), key=str)
    assert len(rows) == 3
    assert (7, 1541106106796, "Sel", "log_data/2018/11/a.json") in rows
    assert (None, 1541106106797, None, "log_data/2018/11/a.json") in rows
    assert (None, None, None, "log_data/2018/11/a.json") in rows


def test_catalog_reader_numbers_records_within_a_file(spark, scratch):
    rec = {"num_songs": 1, "artist_id": "AR1", "artist_latitude": None, "artist_longitude": None,
           "artist_location": "", "artist_name": "A & B", "song_id": "SO1", "title": "It's (live)",
           "duration": 200.5, "year": 0}
    second = dict(rec, song_id="SO2", title="Second")
    _write(f"{scratch}/song_data/A/B/C/TR1.json", json.dumps(rec) + "\n" + json.dumps(second) + "\n")
    _write(f"{scratch}/song_data/A/B/TR2.json", json.dumps(dict(rec, song_id="SO3")))
    _write(f"{scratch}/song_data/A/empty.json", "")
    rows = {(r.source_file, r.line_no): r for r in read_catalog_json(spark, scratch).collect()}
    assert set(rows) == {("song_data/A/B/C/TR1.json", 0), ("song_data/A/B/C/TR1.json", 1), ("song_data/A/B/TR2.json", 0)}
    first = rows[("song_data/A/B/C/TR1.json", 0)]
    assert first.artist_location == "" and first.artist_latitude is None and first.title == "It's (live)"


def test_large_catalogs_are_read_in_parts(spark, scratch):
    # made-up records; one folder has characters that patterns use
    for i, folder in enumerate(["A/A", "A/A", "A/[B]", "A", "C{1}/D", "_left out"]):
        _write(f"{scratch}/song_data/{folder}/TR{i}.json", json.dumps({"song_id": f"SO{i}"}) + "\n" + json.dumps({"song_id": f"SP{i}"}))
    parts = list(catalog_parts(spark, scratch, most=2))
    assert max(len(part.inputFiles()) for part in parts) == 2
    whole = read_catalog_json(spark, scratch)
    assert sorted(map(str, whole.collect())) == sorted(str(r) for part in parts for r in part.collect())
    assert whole.count() == 10
    first = [r.song_id for part in catalog_parts(spark, scratch, first_only=True, most=2) for r in part.collect()]
    assert sorted(first) == ["SO0", "SO1", "SO2", "SO3", "SO4"]


def test_period_reader_lists_only_the_period(spark, scratch):
    for day in ["2018-10-31", "2018-11-01", "2018-11-30", "2018-12-01"]:
        y, m, _ = day.split("-")
        _write(f"{scratch}/log_data/{y}/{m}/{day}-events.json", json.dumps({"ts": 1, "page": day}) + "\n")
    import datetime as dt
    got = sorted(r.page for r in read_log_period(spark, scratch, dt.date(2018, 11, 1), dt.date(2018, 11, 30)).collect())
    assert got == ["2018-11-01", "2018-11-30"]
    assert read_log_period(spark, scratch, dt.date(2017, 1, 1), dt.date(2017, 1, 2)).count() == 0


def test_load_table_from_sql_with_parameters(spark, scratch):
    reset_namespace(spark, "starloom_test_ns", f"{scratch}/ns.db")
    create_table(spark, "starloom_test_ns.users", USERS, f"{scratch}/ns.db/users")
    spark.createDataFrame([(1, "A", "B", "F", "free"), (2, "C", "D", "M", "paid")], USERS).createOrReplaceTempView("src_users")
    load_table(spark, "starloom_test_ns.users", "SELECT * FROM src_users WHERE level = :level", args={"level": "paid"})
    load_table(spark, "starloom_test_ns.users", "SELECT * FROM src_users WHERE level = :level", args={"level": "paid"},
               overwrite=True)
    assert [tuple(r) for r in spark.table("starloom_test_ns.users").collect()] == [(2, "C", "D", "M", "paid")]


def test_songs_are_written_by_year_and_artist_but_read_from_few_files(spark, scratch):
    # made-up songs, each of its own artist; one artist id is empty
    schema = T.StructType([*SONG_FILE_RAW.fields, T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType())])
    songs = [{"song_id": f"SO{i}", "artist_id": f"AR{i}" if i else "", "year": 1990 + i % 3, "source_file": f"{i}.json", "line_no": 0} for i in range(40)]
    spark.createDataFrame([tuple(s.get(c) for c in schema.names) for s in songs], schema).write.parquet(f"{scratch}/song_files.parquet")
    for query, name in ((entrypoints.dim_songs, "songs"), (entrypoints.dim_songs_distinct, "songs-distinct")):
        kept = Path(urlparse(checkpoint_dir(spark)).path)
        before = set(kept.glob(f"starloom-{name}-by-artist-*"))
        found = query(spark, scratch)
        assert len(found.inputFiles()) < 10
        assert {(r.song_id, r.artist_id, r.year) for r in found.collect()} == {(s["song_id"], s["artist_id"], s["year"]) for s in songs}
        (folder,) = set(kept.glob(f"starloom-{name}-by-artist-*")) - before
        assert len(list(folder.glob("year=*/artist_id=*/*.parquet"))) == 40
        assert not list(folder.glob("year=*/artist_id=*/.*.crc"))
        assert spark.read.parquet(str(folder)).count() == 40
