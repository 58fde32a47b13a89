"""Column expressions and staging rules on hand-built rows, including malformed ones."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions import (
    calendar_columns,
    epoch_ms_to_second,
    parse_int,
    parse_whole_long,
    round_half_away,
)
from starloom.plans.staging import (
    stage_breakdown, stage_csv_events, stage_json_by_paths, stage_log_events, stage_payments,
)
from starloom.schemas import LISTEN_CSV_COLUMNS, LISTEN_LOG_RAW


def test_number_parsing(spark):
    df = spark.createDataFrame(
        [("1.54111E+12",), ("1541106106796",), ("1.5",), ("",), ("abc",), ("9.9E+30",), (None,)], "t string"
    )
    got = [r.v for r in df.select(parse_whole_long(F.col("t")).alias("v")).collect()]
    assert got == [1541110000000, 1541106106796, None, None, None, None, None]
    ints = spark.createDataFrame([("12",), ("12.0",), ("-3",), ("99999999999",), ("",)], "t string")
    assert [r.v for r in ints.select(parse_int(F.col("t")).alias("v")).collect()] == [12, None, -3, None, None]


def test_rounding_halves_away_from_zero(spark):
    df = spark.createDataFrame([(200.4,), (200.5,), (-200.5,), (0.49999,)], "d double")
    assert [r.v for r in df.select(round_half_away(F.col("d")).alias("v")).collect()] == [200.0, 201.0, -201.0, 0.0]


def test_calendar_attributes_in_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([(1541106106796,), (1546214400999,), (1541289600000,)], "ts long")
    start = epoch_ms_to_second(F.col("ts"))
    cal = calendar_columns(start)
    rows = df.select(start.alias("s"), *[v.alias(k) for k, v in cal.items()]).collect()
    assert rows[0].s == dt.datetime(2018, 11, 1, 21, 1, 46)
    assert (rows[0].hour, rows[0].day, rows[0].week, rows[0].weekday) == (21, 1, 44, 4)
    assert (rows[1].year, rows[1].week, rows[1].day) == (2018, 1, 31)  # 2018-12-31 is ISO week 1
    assert rows[1].s == dt.datetime(2018, 12, 31, 0, 0, 0)  # .999 ms is truncated
    assert rows[2].weekday == 0  # 2018-11-04 is a Sunday
    assert df.select(calendar_columns(start, monday_first=True)["weekday"]).collect()[2][0] == 6


def _log_rows(spark, rows):
    base = dict.fromkeys(LISTEN_LOG_RAW.fieldNames())
    data = []
    for r in rows:
        d = dict(base, auth="Logged In", level="free", method="PUT", page="NextSong", status=200, itemInSession=0,
                 sessionId=1, ts=1541106106796, userId="5", source_file="log_data/2018/11/2018-11-01-events.json")
        d.update(r)
        data.append(tuple(d[c] for c in LISTEN_LOG_RAW.fieldNames()) + (d["source_file"],))
    schema = T.StructType(LISTEN_LOG_RAW.fields + [T.StructField("source_file", T.StringType())])
    return spark.createDataFrame(data, schema)


def test_stage_log_events_rejects_bad_user_ids(spark):
    # made-up log lines for the test: one logged-out line, one malformed user id, one too large a session,
    # one registration between two milliseconds
    raw = _log_rows(spark, [{"userId": ""}, {"userId": "12x"}, {"sessionId": 2**40}, {"userAgent": '"Agent/1"'}, {"registration": 1.5}])
    staged = stage_log_events(raw)
    rows = staged.rows.collect()
    assert len(rows) == 2
    assert {r.user_id for r in rows} == {None, 5}
    assert {r.user_agent for r in rows} == {None, '"Agent/1"'}
    reasons = sorted(r.reason for r in staged.rejects.collect())
    assert reasons == ["registration: not a whole bigint", "session_id: out of range", "user_id: not a whole int"]
    counts = staged.counts().collect()[0]
    assert (counts.read, counts.kept, counts.rejected) == (5, 2, 3)


def test_stage_csv_events_parses_text(spark):
    def row(**kw):
        d = dict.fromkeys(LISTEN_CSV_COLUMNS, "")
        d.update(kw)
        return tuple(d[c] for c in LISTEN_CSV_COLUMNS) + ("event_data/2018-11-01-events.csv",)

    raw = spark.createDataFrame(
        [row(artist='Say "Hi", Mo', ts="1.54111E+12", registration="1.54003E+12", userId="", length="1.5"),
         row(artist="x", ts="1.5E+0"), row(artist=" spaced ", itemInSession="3", sessionId="9", status="200")],
        ", ".join(f"`{c}` string" for c in LISTEN_CSV_COLUMNS + ["source_file"]),
    )
    staged = stage_csv_events(raw)
    rows = staged.rows.orderBy("artist").collect()
    assert [r.artist for r in rows] == [" spaced ", 'Say "Hi", Mo']
    assert rows[1].ts == 1541110000000 and rows[1].registration == 1540030000000 and rows[1].user_id is None
    assert rows[0].item_in_session == 3 and rows[0].song is None
    assert staged.rejects.count() == 1


def test_stage_payments_quarantines_ambiguous_and_incomplete_rows(spark):
    raw = spark.createDataFrame(
        [(1100015, 201401, 10, 100), (1100015, 201401, 10, 100),  # exact repeat counts once
         (1100023, 201401, 10, 100), (1100023, 201401, 11, 100),  # ambiguous month
         (1100031, 201401, None, 100),  # missing value
         (1100049, 201413, 1, 1),  # no such month
         (1100056, 201402, 0, 0)],  # zero families and zero spend are kept
        "city_code int, year_month int, family_count int, city_expenses long",
    )
    staged = stage_payments(raw)
    assert sorted(tuple(r) for r in staged.rows.collect()) == [(1100015, 201401, 10, 100), (1100056, 201402, 0, 0)]
    reasons = sorted(r.reason for r in staged.rejects.collect())
    assert reasons == ["city-month carried by different rows"] * 2 + ["missing value", "month not 01-12"]


def test_stage_breakdown_normalises_state(spark):
    raw = spark.createDataFrame(
        [(1, " sp ", 201401, 1, 2, 3, 4, 5, 6), (2, "S1", 201401, 1, 1, 1, 1, 1, 1), (3, "rj\t", 201401, 1, 1, 1, 1, 1, 1)],
        "city_code int, state_iso string, year_month int, basic_benefits int, variable_benefits int, "
        "youngling_benefits int, nutriz_benefits int, pregnancy_benefits int, poverty_benefits int",
    )
    staged = stage_breakdown(raw)
    assert sorted((r.city_code, r.state_iso) for r in staged.rows.collect()) == [(1, "SP"), (3, "RJ")]
    assert [r.reason for r in staged.rejects.collect()] == ["state not two letters"]


def test_quoted_csv_round_trip_keeps_text_exactly(spark, scratch):
    from pathlib import Path

    from starloom.sinks.tables import write_csv_quoted
    from starloom.sources.files import read_quoted_csv

    rows = [('He said "hi", twice', "  padded  ", ""), ("Ã© mis-encoded", "Zoë, São Paulo", "plain"), ("", "", "x")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    path = f"{scratch}/extract"
    write_csv_quoted(df.coalesce(1), path)
    text = "".join(p.read_text(encoding="utf-8") for p in sorted(Path(path).glob("part-*.csv")))
    lines = text.splitlines()
    assert lines[0] == '"a","b","c"'
    assert '"He said ""hi"", twice","  padded  ",""' in lines
    back = read_quoted_csv(spark, path, ["a", "b", "c"])
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_staging_counts_read_kept_and_rejected(spark):
    raw = spark.createDataFrame(
        [(1100015, 201401, 10, 100), (1100015, 201401, 10, 100), (1100031, 201401, None, 100)],
        "city_code int, year_month int, family_count int, city_expenses long",
    )
    read, kept, rejected = stage_payments(raw).counts().first()
    assert (read, kept, rejected) == (3, 1, 1)


def test_json_lines_are_staged_by_paths_into_nested_values(spark):
    # made-up lines: a nested text and list element, a missing key, and values that don't fit
    lines = [
        ' {"who": {"id": "12"}, "tags": ["x", " y "], "ts": 1.5E3}', '{"tags": [], "ts": null, "WHO": {"id": "9"}}', '{"who": {"id": ""}}',
        '{"who": {"id": "1x"}}', '{"ts": 1.5}', '{"tags": ["x", {}]}', '{"ts": true}', "no JSON",
    ]
    paths = [("user_id", "$.who.id", "int"), ("tag", "$.tags[1]", "string"), ("ts", "$.ts", "bigint")]
    staged = stage_json_by_paths(spark.createDataFrame([(v,) for v in lines], "value string"), paths)
    assert [tuple(r) for r in staged.rows.collect()] == [(12, " y ", 1500), (None, None, None), (None, None, None)]
    assert [(r.value, r.reason.split(":")[0]) for r in staged.rejects.collect()] == list(zip(lines[3:], ["user_id", "ts", "tag", "ts", "not JSON"]))


def test_json_lines_are_parsed_once_for_all_columns(spark):
    lines = spark.range(3).selectExpr("concat('{\"ts\":', id, '}') AS value")
    plan = stage_json_by_paths(lines).rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parsejson") + plan.lower().count("parse_json") == 1, plan
