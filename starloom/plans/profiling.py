"""Input audits: column profiles, repeated and conflicting lines, late files, file manifest."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.quality import union_all
from starloom.plans.plays import PLAY_PAGE


def _as_text(field: T.StructField):
    """The column as text, with values Spark counts as equal (0.0 and -0.0) made equal."""
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        c = F.when(c == 0, F.lit(0.0).cast(field.dataType)).otherwise(c)
    return c.cast("string")


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, nulls, empty strings, exact distinct values, longest text,
    and the table's repeated rows.

    Equal rows are brought together first and kept once with their number. They are
    unpivoted to (column, value-as-text) pairs and counted per pair; the per-column figures
    are one small aggregation over those counts. Rows are dealt out before anything is
    gathered, so a task's memory does not grow with the size of an input file.
    """
    fields = df.schema.fields
    columns = [F.col(f"`{f.name}`") for f in fields]
    rows = df.repartition(*columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    pairs = rows.select(
        "_copies",
        F.explode(
            F.array(*[
                F.struct(F.lit(i).alias("col"), _as_text(f).alias("value")) for i, f in enumerate(fields)
            ])
        ).alias("p"),
    ).select("p.col", "p.value", "_copies")
    counted = pairs.groupBy("col", "value").agg(F.sum("_copies").alias("n"), F.count(F.lit(1)).alias("distinct_rows"))
    per_column = counted.groupBy("col").agg(
        F.sum("n").alias("rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("value") == "", F.col("n"))), F.lit(0)).alias("empty"),
        F.count("value").alias("distinct_values"),
        F.max(F.char_length("value")).alias("longest"),
    )
    names = F.array(*[F.lit(f.name) for f in fields])
    is_text = F.array(*[F.lit(isinstance(f.dataType, T.StringType)) for f in fields])
    text = F.element_at(is_text, F.col("col") + 1)
    return per_column.select(
        F.lit(table_name).alias("table_name"),
        F.element_at(names, F.col("col") + 1).alias("column_name"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("nulls").cast("bigint").alias("nulls"),
        F.when(text, F.col("empty")).cast("bigint").alias("empty_strings"),
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
        F.when(text, F.col("longest")).cast("int").alias("max_length"),
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
    )


def input_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every column of every given table."""
    return union_all([profile_table(df, name) for name, df in tables.items()])


def duplicate_events_report(raw_log: DataFrame) -> DataFrame:
    """Per daily file: lines, exact repeats, and session positions carried by conflicting lines.

    A position ``(sessionId, itemInSession)`` conflicts when, over the whole
    log, it occurs with more than one distinct combination of the other
    columns (null equal to null).

    All lines of a position are brought together once, and everything is counted there.
    """
    pos = ["sessionId", "itemInSession"]
    others = F.struct(*[c for c in raw_log.columns if c not in (*pos, "source_file")])
    lines = raw_log.repartition(*pos).groupBy(*pos, *[c for c in raw_log.columns if c not in pos]).agg(F.count(F.lit(1)).alias("_copies"))
    per_position = lines.groupBy(*pos, "source_file").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct"), F.min(others).alias("_lo"), F.max(others).alias("_hi")
    )
    position = Window.partitionBy(*pos)
    conflict = (F.min("_lo").over(position) != F.max("_hi").over(position)) & F.col(pos[0]).isNotNull() & F.col(pos[1]).isNotNull()
    return (
        per_position.select("source_file", "_rows", "_distinct", conflict.alias("_conflict"))
        .where(F.col("source_file").isNotNull())
        .groupBy("source_file")
        .agg(
            F.sum("_rows").alias("rows"), F.sum(F.col("_rows") - F.col("_distinct")).alias("repeated_rows"),
            F.count_if("_conflict").alias("conflicting_keys"),
        )
    )


def file_date(source_file) -> F.Column:
    return F.to_date(F.regexp_extract(source_file, r"(\d{4}-\d{2}-\d{2})", 1))


def late_arrivals(raw_log: DataFrame) -> DataFrame:
    """Per daily file: lines belonging to earlier or later days, and the largest delay in days."""
    d = raw_log.select(
        "source_file",
        file_date(F.col("source_file")).alias("file_date"),
        F.to_date(F.timestamp_millis("ts")).alias("_event_date"),
    )
    out = d.groupBy("source_file", "file_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_event_date") < F.col("file_date")).alias("late_rows"),
        F.count_if(F.col("_event_date") > F.col("file_date")).alias("early_rows"),
        F.min("_event_date").alias("_earliest"),
    )
    return out.select(
        "source_file", "file_date", "rows", "late_rows", "early_rows",
        F.greatest(F.datediff("file_date", "_earliest"), F.lit(0)).cast("int").alias("max_days_late"),
    )


def ingest_manifest(catalog: DataFrame, raw_log: DataFrame) -> DataFrame:
    """Every input file with the records read from it, its plays and its time span."""
    cat = catalog.groupBy("source_file").agg(F.count(F.lit(1)).alias("records")).select(
        F.lit("catalog").alias("dataset"), "source_file", "records",
        F.lit(0).cast("bigint").alias("plays"),
        F.lit(None).cast("timestamp").alias("first_ts"), F.lit(None).cast("timestamp").alias("last_ts"),
    )
    log = raw_log.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("page") == PLAY_PAGE).alias("plays"),
        F.timestamp_millis(F.min("ts")).alias("first_ts"),
        F.timestamp_millis(F.max("ts")).alias("last_ts"),
    ).select(F.lit("log").alias("dataset"), "source_file", "records", "plays", "first_ts", "last_ts")
    files = cat.unionByName(log)
    totals = files.groupBy("dataset").agg(F.count(F.lit(1)).alias("files_total"))
    return files.join(F.broadcast(totals), "dataset")
