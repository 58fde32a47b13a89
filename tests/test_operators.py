"""Keyed merges, gap-free keys, lookup layout and quality checks on small hand-built rows."""

import pytest
from pyspark.sql import functions as F
from starloom.operators.merge import first_per_key, insert_if_absent, last_per_key, upsert_columns, upsert_rows
from starloom.operators.sequence import sequential_key


def test_first_and_last_per_key_pick_by_order_and_keep_later_nulls(spark):
    df = spark.createDataFrame(
        [(1, 10, "a", "free"), (1, 20, "b", None), (2, 5, None, "paid"), (2, 5, "z", "paid")],
        "k int, t int, name string, level string",
    )
    first = {r.k: (r.name, r.level) for r in first_per_key(df, ["k"], ["t"]).collect()}
    last = {r.k: (r.name, r.level) for r in last_per_key(df, ["k"], ["t"]).collect()}
    assert first[1] == ("a", "free")
    assert last[1] == ("b", None)  # a later null wins
    # ties on the ordering are broken by the values, the same way every run
    assert first[2] == (None, "paid") and last[2] == ("z", "paid")


def test_upsert_columns_is_idempotent_and_ignores_late_older_rows(spark):
    batch1 = spark.createDataFrame(
        [(7, 100, "Ann", "free"), (7, 300, "Ann B", "paid")], "user_id int, ts long, name string, level string"
    )
    late = spark.createDataFrame([(7, 200, "Early", "free"), (8, 50, "Bo", None)], batch1.schema)
    users = upsert_columns(None, batch1, ["user_id"], ["ts"], kept=["name"], updated=["level"])
    users = spark.createDataFrame(users.collect(), users.schema)
    merged = upsert_columns(users, late, ["user_id"], ["ts"], kept=["name"], updated=["level"])
    got = {r.user_id: (r.name, r.level) for r in merged.collect()}
    assert got == {7: ("Ann", "paid"), 8: ("Bo", None)}
    again = upsert_columns(merged, late, ["user_id"], ["ts"], kept=["name"], updated=["level"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_insert_if_absent_never_changes_existing_rows(spark):
    target = spark.createDataFrame([("s1", "old")], "id string, title string")
    incoming = spark.createDataFrame([("s1", "new"), ("s2", "b"), ("s2", "a")], "id string, title string")
    out = {r.id: r.title for r in insert_if_absent(target, incoming, ["id"], ["title"]).collect()}
    assert out == {"s1": "old", "s2": "a"}


def test_upsert_rows_last_write_wins(spark):
    target = spark.createDataFrame([(1, "f1", "x")], "k int, f string, v string")
    incoming = spark.createDataFrame([(1, "f2", "y"), (2, "f1", "z")], target.schema)
    out = {r.k: r.v for r in upsert_rows(target, incoming, ["k"], ["f"]).collect()}
    assert out == {1: "y", 2: "z"}


@pytest.mark.parametrize("ordered", [True, False])
def test_sequential_key_is_gap_free(spark, ordered):
    df = spark.range(0, 5000, numPartitions=7).select(((F.col("id") * 7919) % 5000).alias("v"))
    keyed = sequential_key(df, "key", order_by=["v"] if ordered else None, start=1)
    rows = keyed.collect()
    keys = sorted(r.key for r in rows)
    assert keys == list(range(1, 5001))
    if ordered:
        assert all(r.key == r.v + 1 for r in rows)
