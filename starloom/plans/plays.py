"""The listening log as actions and plays.

A page action is identified by ``(sessionId, itemInSession, ts)``. Exact
repeats and late re-deliveries of one action are kept once: the line
delivered first wins, i.e. the earliest file and, within it, the earliest
line. When the source exposes each line's position (Parquet's
``_metadata.row_index``) the pick is a ``row_number()`` over the action key,
which Catalyst prunes through, so a query reading three columns scans and
shuffles three columns; otherwise the smallest line by value breaks ties.
The action key is nearly unique, so this partitioning has no hot key. A play
is an action whose page is exactly ``NextSong``; the page filter runs before
the de-duplication and pushes into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import epoch_ms_to_second, epoch_ms_to_timestamp
from starloom.operators.merge import first_per_key
from starloom.plans.staging import conform_log_columns

ACTION_KEY = ["session_id", "item_in_session", "ts"]
LINE_POS = "line_pos"
PLAY_PAGE = "NextSong"


def _line_position(raw: DataFrame) -> Column | None:
    """Position of each line in the stored table (file by hash of its name, then row), when the source can tell."""
    position = F.struct(F.xxhash64("_metadata.file_name"), "_metadata.row_index")
    try:
        raw.select(position)
    except AnalysisException:
        return None
    return position


def conform_log(raw: DataFrame) -> DataFrame:
    """Raw log rows with typed snake-case columns plus ``start_time`` and ``event_time``.

    ``user_id`` is null for an empty user id; ``start_time`` is ``ts``
    truncated to the second, ``event_time`` keeps the milliseconds. When the
    source exposes line positions they are kept as ``line_pos``.
    """
    typed = conform_log_columns(raw)
    pos = _line_position(raw)
    extra = [pos.alias(LINE_POS)] if pos is not None else []
    return raw.select(*[v.alias(k) for k, v in typed.items()], *extra).select(
        *[c for c in typed] + ([LINE_POS] if extra else []),
        epoch_ms_to_second(F.col("ts")).alias("start_time"),
        epoch_ms_to_timestamp(F.col("ts")).alias("event_time"),
    )


def distinct_actions(log: DataFrame, in_time_order: bool = False) -> DataFrame:
    """One row per action key: the line delivered first.

    Lines are dealt out before they are sorted, so a task sorts its share of the lines and not
    a whole file of them. ``in_time_order`` deals them by ranges of ``ts``: each task then holds
    a stretch of time and can write its rows by month without another shuffle.
    """
    return first_lines(log.repartitionByRange("ts") if in_time_order else log.repartition(*ACTION_KEY))


def first_lines(log: DataFrame, keys: Sequence[str] = ACTION_KEY) -> DataFrame:
    """:func:`distinct_actions` of lines that have been dealt out already; ``keys`` may name more that repeats share."""
    if LINE_POS in log.columns:
        first = Window.partitionBy(*keys).orderBy("source_file", LINE_POS)
        ranked = log.withColumn("_rank", F.row_number().over(first))
        return ranked.where(F.col("_rank") == 1).drop("_rank", LINE_POS)
    return first_per_key(log, keys, ["source_file"])


def log_actions(raw: DataFrame) -> DataFrame:
    """All page actions of the raw log, each action once."""
    return distinct_actions(conform_log(raw))


def play_lines(raw: DataFrame) -> DataFrame:
    """The lines of all plays (page ``NextSong``), repeats included."""
    return conform_log(raw.where(F.col("page") == PLAY_PAGE))


def plays(raw: DataFrame, in_time_order: bool = False) -> DataFrame:
    """All plays (page ``NextSong``) of the raw log, each play once."""
    return distinct_actions(play_lines(raw), in_time_order)


def user_plays(raw: DataFrame) -> DataFrame:
    """Plays that carry a user id."""
    return plays(raw).where(F.col("user_id").isNotNull())


def plays_from_staged(staged: DataFrame) -> DataFrame:
    """Plays from rows already in the staged event schema (snake case, typed)."""
    rows = staged.where(F.col("page") == PLAY_PAGE).select(
        *staged.columns,
        epoch_ms_to_second(F.col("ts")).alias("start_time"),
        epoch_ms_to_timestamp(F.col("ts")).alias("event_time"),
    )
    return distinct_actions(rows)
