"""How rows are dealt to tasks, so that memory and shuffled data stay in proportion to the log."""

import contextlib
import io
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql import types as T
from starloom.plans.listeners import listener_lifetime_value
from starloom.plans.plays import plays
from starloom.plans.profiling import profile_table
from starloom.plans.star import fact_plays
from starloom.schemas import LISTEN_LOG_RAW, SONG_FILE_RAW
from starloom.sinks.tables import overwrite_partitions

HOUR = 3_600_000
LOG = T.StructType([*LISTEN_LOG_RAW.fields, T.StructField("source_file", T.StringType())])
RECORDS = T.StructType([*SONG_FILE_RAW.fields, T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType())])


def stored_log(spark, scratch, hours):
    """A stored log with one play an hour, delivered twice; all made up for the test."""
    line = {"page": "NextSong", "userId": "3", "level": "free", "song": "T", "artist": "A", "length": 10.5, "registration": 0.0}
    lines = [line | {"sessionId": h % 7, "itemInSession": h, "ts": h * HOUR, "source_file": f} for h in range(hours) for f in "ab"]
    spark.createDataFrame([tuple(x.get(c) for c in LOG.names) for x in lines], LOG).write.parquet(f"{scratch}/log")
    return spark.read.parquet(f"{scratch}/log")


def plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as out:
        df.explain()
    return out.getvalue()


def before_shuffle(df):
    """The steps between the last listed input and its first shuffle."""
    return plan(df).rsplit("Exchange", 1)[1].split("\n", 1)[1]


def test_repeated_plays_are_sorted_after_lines_are_dealt_out(spark, scratch):
    found = plays(stored_log(spark, scratch, 5))
    assert "Sort" not in before_shuffle(found)
    assert found.count() == 5


def test_fact_comes_in_time_order_with_one_shuffle(spark, scratch):
    fact = fact_plays(stored_log(spark, scratch, 400), spark.createDataFrame([], RECORDS))
    shuffles = [line for line in plan(fact).splitlines() if "Exchange rangepartitioning(ts" in line]
    assert len(shuffles) == 1
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        spans = fact.groupBy(F.spark_partition_id().alias("task")).agg(
            F.min("start_time").alias("first"), F.max("start_time").alias("last"), F.count("*").alias("n")
        ).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    spans.sort(key=lambda r: r["first"])
    assert len(spans) > 1 and sum(r.n for r in spans) == 400
    assert all(a["last"] < b["first"] for a, b in zip(spans, spans[1:]))


def test_lifetime_value_joins_each_listener_once(spark, scratch):
    value = listener_lifetime_value(stored_log(spark, scratch, 50))
    joins = [line for line in plan(value).splitlines() if "Join" in line]
    assert len(joins) == 2
    assert [(r.user_id, r.paid_months, r.plays) for r in value.collect()] == [(3, 0, 50)]


def test_profile_deals_rows_out_before_it_gathers_them(spark):
    table = spark.createDataFrame([("a", 0.0), ("a", -0.0), ("", None), ("b", 1.0)], "t string, d double")
    profile = profile_table(table, "x")
    assert "Aggregate" not in before_shuffle(profile)
    got = {r.column_name: (r.rows, r.nulls, r.empty_strings, r.distinct_values, r.max_length, r.repeated_rows) for r in profile.collect()}
    assert got == {"t": (4, 0, 1, 3, 1, 1), "d": (4, 1, None, 2, None, 1)}
