"""Staging: conform each raw feed to its typed schema and set aside rows that break its rules.

Every stager returns :class:`Staged` with the kept ``rows`` and the rejected
rows (``rejects``, with a ``reason``). Types are converted with ``try_cast``
so one bad value never fails a load; a non-empty value that does not convert
is a reject, never a silent null.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import empty_to_null, parse_int, parse_whole_long
from starloom.schemas import BENEFIT_COUNTS, STAGED_CSV_EVENTS, STAGED_EVENTS, STAGED_SONGS


@dataclass
class Staged:
    rows: DataFrame
    rejects: DataFrame
    source: DataFrame | None = None

    def counts(self) -> DataFrame:
        """Rows read, rows kept and rows rejected, as one row (one pass over each)."""
        flags = self.rows.select(F.lit(1).alias("k")).unionByName(self.rejects.select(F.lit(0).alias("k")))
        if self.source is not None:
            flags = flags.unionByName(self.source.select(F.lit(2).alias("k")))
        read = F.count_if(F.col("k") == 2) if self.source is not None else F.count_if(F.col("k") < 2)
        return flags.agg(
            read.alias("read"),
            F.count_if(F.col("k") == 1).alias("kept"),
            F.count_if(F.col("k") == 0).alias("rejected"),
        )


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failed check, or null when all pass."""
    out = F.lit(None).cast("string")
    for failed, reason in reversed(checks):
        out = F.when(failed, F.lit(reason)).otherwise(out)
    return out


def _split(df: DataFrame, reason: Column, columns: list[str]) -> Staged:
    tagged = df.withColumn("_reason", reason)
    rows = tagged.where(F.col("_reason").isNull()).select(*columns)
    rejects = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return Staged(rows, rejects)


# ---------------------------------------------------------------- listening log (JSON)
def conform_log_columns(raw: DataFrame) -> dict[str, Column]:
    """Typed snake-case columns of raw log rows; values that do not convert become null."""
    user_text = F.col("userId")
    return {
        "artist": F.col("artist"),
        "auth": F.col("auth"),
        "first_name": F.col("firstName"),
        "gender": F.col("gender"),
        "item_in_session": F.col("itemInSession").try_cast("int"),
        "last_name": F.col("lastName"),
        "length": F.col("length").cast("double"),
        "level": F.col("level"),
        "location": F.col("location"),
        "method": F.col("method"),
        "page": F.col("page"),
        "registration": F.when(F.col("registration") % 1 == 0, F.col("registration").try_cast("bigint")),
        "session_id": F.col("sessionId").try_cast("int"),
        "song": F.col("song"),
        "status": F.col("status").try_cast("int"),
        "ts": F.col("ts").cast("bigint"),
        "user_agent": F.col("userAgent"),
        "user_id": F.when(user_text != "", parse_int(user_text)),
        "source_file": F.col("source_file"),
    }


def stage_log_events(raw: DataFrame) -> Staged:
    """Raw JSON log rows to the typed event schema, one row per input line.

    Text passes through unchanged (quotes around the user agent stay). A line
    whose user id is not a whole number, or whose number does not fit its
    type, goes to ``rejects``.
    """
    typed = conform_log_columns(raw)
    checks = [
        ((F.col("userId") != "") & typed["user_id"].isNull(), "user_id: not a whole int"),
        (F.col("itemInSession").isNotNull() & typed["item_in_session"].isNull(), "item_in_session: out of range"),
        (F.col("sessionId").isNotNull() & typed["session_id"].isNull(), "session_id: out of range"),
        (F.col("status").isNotNull() & typed["status"].isNull(), "status: out of range"),
        (F.col("registration").isNotNull() & typed["registration"].isNull(), "registration: not a whole bigint"),
    ]
    df = raw.select(
        *[v.alias(k) for k, v in typed.items()],
        *[c.alias(f"_bad{i}") for i, (c, _) in enumerate(checks)],
        *[F.col(c).alias(f"raw_{c}") for c in ("userId", "itemInSession", "sessionId", "status", "registration")],
    )
    reason = _first_failure([(F.col(f"_bad{i}"), r) for i, (_, r) in enumerate(checks)])
    staged = _split(df, reason, STAGED_EVENTS.fieldNames())
    staged.rejects = staged.rejects.drop(*[f"_bad{i}" for i in range(len(checks))])
    return staged


# ---------------------------------------------------------------- listening log (CSV text)
def stage_csv_events(raw: DataFrame) -> Staged:
    """Daily CSV rows (all text) to the typed event schema.

    An empty string becomes null in every column. ``ts`` and ``registration``
    are the exact value of their scientific-notation text. A non-empty number
    that does not parse sends the row to ``rejects``.
    """
    t = {c: empty_to_null(F.col(c)) for c in raw.columns if c != "source_file"}
    parsed = {
        "item_in_session": parse_int(t["itemInSession"]),
        "session_id": parse_int(t["sessionId"]),
        "status": parse_int(t["status"]),
        "user_id": parse_int(t["userId"]),
        "length": t["length"].try_cast("double"),
        "ts": parse_whole_long(t["ts"]),
        "registration": parse_whole_long(t["registration"]),
    }
    source = {
        "item_in_session": "itemInSession", "session_id": "sessionId", "status": "status",
        "user_id": "userId", "length": "length", "ts": "ts", "registration": "registration",
    }
    typed = {
        "artist": t["artist"], "auth": t["auth"], "first_name": t["firstName"],
        "gender": t["gender"], "item_in_session": parsed["item_in_session"],
        "last_name": t["lastName"], "length": parsed["length"], "level": t["level"],
        "location": t["location"], "method": t["method"], "page": t["page"],
        "registration": parsed["registration"], "session_id": parsed["session_id"],
        "song": t["song"], "status": parsed["status"], "ts": parsed["ts"],
        "user_id": parsed["user_id"], "source_file": F.col("source_file"),
    }
    checks = [(t[source[k]].isNotNull() & v.isNull(), f"{k}: not a number of its type")
              for k, v in parsed.items()]
    df = raw.select(
        *[v.alias(k) for k, v in typed.items()],
        *[c.alias(f"_bad{i}") for i, (c, _) in enumerate(checks)],
        *[F.col(c).alias(f"raw_{c}") for c in source.values()],
    )
    reason = _first_failure([(F.col(f"_bad{i}"), r) for i, (_, r) in enumerate(checks)])
    staged = _split(df, reason, STAGED_CSV_EVENTS.fieldNames())
    staged.rejects = staged.rejects.drop(*[f"_bad{i}" for i in range(len(checks))])
    return staged


# ---------------------------------------------------------------- JSON lines by paths
def _path(key: str) -> str:
    return f"$['{key}']"


#: Column, JSON path and type of each staged value of a log line.
EVENT_PATHS = [
    ("artist", _path("artist"), "string"), ("auth", _path("auth"), "string"), ("first_name", _path("firstName"), "string"),
    ("gender", _path("gender"), "string"), ("item_in_session", _path("itemInSession"), "int"), ("last_name", _path("lastName"), "string"),
    ("length", _path("length"), "double"), ("level", _path("level"), "string"), ("location", _path("location"), "string"),
    ("method", _path("method"), "string"), ("page", _path("page"), "string"), ("registration", _path("registration"), "bigint"),
    ("session_id", _path("sessionId"), "int"), ("song", _path("song"), "string"), ("status", _path("status"), "int"),
    ("ts", _path("ts"), "bigint"), ("user_agent", _path("userAgent"), "string"), ("user_id", _path("userId"), "int"),
]


def stage_json_by_paths(lines: DataFrame, columns: list[tuple[str, str, str]] = EVENT_PATHS) -> Staged:
    """JSON lines (column ``value``) staged through one JSON path per output column.

    ``columns`` lists name, path and type; a path may lead into nested objects and list
    elements, as in ``$.device.tags[0]``. Missing keys and JSON nulls give null, and so does
    an empty text where a number is asked for. Lines that aren't JSON, or hold a value that
    doesn't fit its type (a fraction for a whole number, anything but text for a text), are rejects.
    """

    def found(line: Column) -> Column:
        return F.struct(line.isNull().alias("_bad"), *(F.try_variant_get(line, path, "variant").alias(name) for name, path, _ in columns))

    def staged(line: Column) -> Column:
        checks = [(line["_bad"], "not JSON")]
        typed = []
        for name, _, kind in columns:
            text = F.try_variant_get(line[name], "$", "string")
            value = text if kind == "string" else text.try_cast("double") if kind == "double" else F.try_variant_get(line[name], "$", kind)
            given = line[name].isNotNull() & ~F.is_variant_null(line[name])
            if kind == "string":
                unfit = given & (F.schema_of_variant(line[name]) != "STRING")
            else:
                unfit = ((given & value.isNull()) | ~text.try_cast("double").eqNullSafe(value.cast("double"))) & ~text.eqNullSafe(F.lit(""))
            typed.append(value.alias(name))
            checks.append((unfit, f"{name}: not a value of its type"))
        return F.struct(*typed, _first_failure(checks).alias("_reason"))

    # As elements of an array each line is parsed, and each path followed, once; plain columns would repeat both in every expression on them.
    rows = F.explode(F.transform(F.transform(F.array(F.try_parse_json("value")), found), staged))
    parsed = lines.select("value", rows.alias("_row")).select("value", "_row.*")
    split = _split(parsed, F.col("_reason"), [name for name, _, _ in columns])
    return Staged(split.rows, split.rejects.select("value", "reason"), lines)


# ---------------------------------------------------------------- song catalog
def stage_song_catalog(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Catalog records with their declared types, one row per record, values unchanged.

    ``extra`` names raw columns to carry along (such as ``line_no``).
    """
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STAGED_SONGS.fields], *extra)


# ---------------------------------------------------------------- welfare feeds
def _dedupe_unambiguous(valid: DataFrame, key: list[str], values: list[str]) -> tuple[DataFrame, DataFrame]:
    """Collapse exact repeats and split off keys carried by more than one distinct row.

    One aggregation by key: a key is unambiguous exactly when the smallest and
    largest of its rows are equal.
    """
    row = F.struct(*values)
    per_key = valid.groupBy(*key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    kept = per_key.where(F.col("_lo") == F.col("_hi")).select(
        *key, *[F.col("_lo")[v].alias(v) for v in values]
    )
    ambiguous = per_key.where(F.col("_lo") != F.col("_hi")).select(*key)
    return kept, ambiguous


def stage_payments(raw: DataFrame) -> Staged:
    """Monthly payment totals: one row per (city_code, year_month) that passes the feed's rules.

    Quarantined: rows with a null, rows whose month is not 01-12, and every
    row of a city-month carried by two different rows. Exact repeats count
    once; zero families and zero spend are valid.
    """
    cols = ["city_code", "year_month", "family_count", "city_expenses"]
    df = raw.select(
        F.col("city_code").cast("int").alias("city_code"),
        F.col("year_month").cast("int").alias("year_month"),
        F.col("family_count").cast("int").alias("family_count"),
        F.col("city_expenses").cast("bigint").alias("city_expenses"),
    )
    reason = _first_failure([
        (reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols]), "missing value"),
        (~(F.col("year_month") % 100).between(1, 12), "month not 01-12"),
    ])
    first = _split(df, reason, cols)
    kept, ambiguous = _dedupe_unambiguous(first.rows, ["city_code", "year_month"], cols[2:])
    amb_rows = first.rows.join(ambiguous, ["city_code", "year_month"], "left_semi").withColumn(
        "reason", F.lit("city-month carried by different rows")
    )
    return Staged(kept.select(*cols), first.rejects.unionByName(amb_rows), raw)


def normalise_state(state: Column) -> Column:
    return F.upper(F.regexp_replace(state, r"^\s+|\s+$", ""))


def stage_breakdown(raw: DataFrame) -> Staged:
    """Monthly benefit breakdown with a trimmed, upper-cased two-letter state.

    Quarantined: a state that is not two ASCII letters after normalising, a
    null in any column, and every row of a city-month carried by two
    different rows.
    """
    cols = ["city_code", "year_month", "state_iso", *BENEFIT_COUNTS]
    df = raw.select(
        F.col("city_code").cast("int").alias("city_code"),
        F.col("year_month").cast("int").alias("year_month"),
        normalise_state(F.col("state_iso")).alias("state_iso"),
        *[F.col(c).cast("int").alias(c) for c in BENEFIT_COUNTS],
        F.col("state_iso").alias("raw_state_iso"),
    )
    reason = _first_failure([
        (reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols]), "missing value"),
        (~F.col("state_iso").rlike("^[A-Z]{2}$"), "state not two letters"),
    ])
    first = _split(df, reason, cols)
    kept, ambiguous = _dedupe_unambiguous(first.rows, ["city_code", "year_month"], cols[2:])
    amb_rows = (
        first.rows.join(ambiguous, ["city_code", "year_month"], "left_semi")
        .withColumn("raw_state_iso", F.col("state_iso"))
        .withColumn("reason", F.lit("city-month carried by different rows"))
    )
    return Staged(kept.select(*cols), first.rejects.unionByName(amb_rows), raw)
