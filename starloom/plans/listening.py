"""Listening analytics over the de-duplicated log: when, who, what and how long.

Top-k queries rank with ``rank()`` and filter on it, which Spark plans as a
``WindowGroupLimit`` before the shuffle, so each task forwards only its local
top rows per group. Per-user sequences (level spells) are cut into
(user, hour) chunks and stitched back with chunk summaries, so the heaviest
user never becomes one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import browser, platform, state_of_location, weekday_sunday0
from starloom.plans.plays import PLAY_PAGE, log_actions, plays, user_plays

# Per-user sequences are processed in chunks of this many milliseconds of event time.
CHUNK_MS = 3_600_000


def plays_by_hour_weekday(raw_log: DataFrame) -> DataFrame:
    """Plays, listeners and paid plays by weekday (Sunday = 0) and UTC hour."""
    p = plays(raw_log)
    return p.groupBy(
        weekday_sunday0(F.col("start_time")).alias("weekday"), F.hour("start_time").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        F.count_if(F.col("level") == "paid").alias("paid_plays"),
    )


def top_songs_monthly(raw_log: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most played (song, artist) pairs of each month, ties kept."""
    p = plays(raw_log).where(F.col("song").isNotNull())
    per_song = p.groupBy(
        F.year("start_time").alias("year"), F.month("start_time").alias("month"), "song", "artist"
    ).agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"))
    rank = F.rank().over(Window.partitionBy("year", "month").orderBy(F.desc("plays")))
    return per_song.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top)


def top_artists_by_listeners(raw_log: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` artists by distinct listeners over the whole log, ties kept."""
    p = plays(raw_log).where(F.col("artist").isNotNull())
    per_artist = p.groupBy("artist").agg(
        F.count_distinct("user_id").alias("listeners"), F.count(F.lit(1)).alias("plays")
    )
    rank = F.rank().over(Window.orderBy(F.desc("listeners")))
    return per_artist.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top)


def daily_active_users(raw_log: DataFrame) -> DataFrame:
    """Per UTC day of ``ts``: active, playing and paying users, sessions and plays.

    The distinct counts run over one row per day, user and session.
    """
    visits = log_actions(raw_log).groupBy(
        F.to_date("event_time").alias("activity_date"), "user_id", "session_id"
    ).agg(F.count_if(F.col("page") == PLAY_PAGE).alias("plays"), F.count_if(F.col("level") == "paid").alias("_paid"))
    return visits.groupBy("activity_date").agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct(F.when(F.col("plays") > 0, F.col("user_id"))).alias("playing_users"),
        F.count_distinct(F.when(F.col("_paid") > 0, F.col("user_id"))).alias("paid_users"),
        F.count_distinct("session_id").alias("sessions"),
        F.sum("plays").alias("plays"),
    )


def session_summary(raw_log: DataFrame) -> DataFrame:
    """One row per session: user, first and last action, duration, actions, plays,
    distinct songs, seconds listened and whether it ended in a cancellation."""
    a = log_actions(raw_log)
    is_play = F.col("page") == PLAY_PAGE
    song = F.when(is_play & F.col("song").isNotNull() & F.col("artist").isNotNull(), F.struct("song", "artist"))
    out = a.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
        F.count(F.lit(1)).alias("actions"),
        F.count_if(is_play).alias("plays"),
        F.count_distinct(song).alias("distinct_songs"),
        F.coalesce(F.sum(F.when(is_play, F.col("length"))), F.lit(0.0)).alias("listened_seconds"),
        F.max(F.col("page") == "Cancellation Confirmation").alias("cancelled"),
    )
    return out.select(
        "session_id", "user_id",
        F.timestamp_millis("_first").alias("first_ts"), F.timestamp_millis("_last").alias("last_ts"),
        ((F.col("_last") - F.col("_first")) / 1000.0).alias("duration_seconds"),
        "actions", "plays", "distinct_songs", "listened_seconds", "cancelled",
    )


def user_level_history(raw_log: DataFrame) -> DataFrame:
    """Slowly changing user dimension: one row per spell of a subscription level.

    Rows of a user are ordered by (ts, session_id, item_in_session). First, only
    rows that change the level inside a (user, hour) chunk and each chunk's first row
    are kept; the last of them has the level that the chunk ends with. The few that
    are left are then compared across chunks. So no window ever holds all rows of one
    user, and a user with a third of all rows is spread over as many tasks as hours.
    """
    order = ["ts", "session_id", "item_in_session"]
    chunk = F.floor(F.col("ts") / CHUNK_MS)
    by_user = Window.partitionBy("user_id").orderBy(*order)
    starts = log_actions(raw_log).where(F.col("user_id").isNotNull()).select(
        "user_id", *order, "level", "first_name", "last_name", chunk.alias("_chunk")
    )
    for window in (Window.partitionBy("user_id", "_chunk").orderBy(*order), by_user):
        starts = starts.withColumns(
            {"_before": F.lag("level").over(window), "_pos": F.row_number().over(window)}
        ).where((F.col("_pos") == 1) | ~F.col("_before").eqNullSafe(F.col("level")))
    spells = starts.select(
        "user_id", "level", "first_name", "last_name", *order,
        F.row_number().over(by_user).cast("int").alias("spell_no"),
        F.lead("ts").over(by_user).alias("_next"),
    )
    return spells.select(
        "user_id", "spell_no", "level",
        F.timestamp_millis("ts").alias("valid_from"),
        F.timestamp_millis("_next").alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
        "first_name", "last_name",
    )


def level_changes_monthly(raw_log: DataFrame) -> DataFrame:
    """Upgrades, downgrades and other level changes per month of the change."""
    spells = user_level_history(raw_log)
    prev = F.lag("level").over(Window.partitionBy("user_id").orderBy("spell_no"))
    changes = spells.withColumn("_prev", prev).where(F.col("spell_no") >= 2)
    up = (F.col("level") == "paid") & (F.col("_prev") == "free")
    down = (F.col("level") == "free") & (F.col("_prev") == "paid")
    return changes.groupBy(
        F.year("valid_from").alias("year"), F.month("valid_from").alias("month")
    ).agg(
        F.count_if(up).alias("upgrades"),
        F.count_if(down).alias("downgrades"),
        F.count_if(~(up | down)).alias("other_changes"),
    )


def retention_cohorts(raw_log: DataFrame) -> DataFrame:
    """Weekly retention by the Monday-based week of each user's first play."""
    p = user_plays(raw_log).select("user_id", F.date_trunc("week", "start_time").cast("date").alias("week"))
    weeks = p.distinct()
    cohorts = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        weeks.join(cohorts, "user_id")
        .select("user_id", "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return active.join(sizes, "cohort_week").select(
        "cohort_week", "week_offset", "cohort_size", "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"),
    )


def plays_by_user_state(raw_log: DataFrame) -> DataFrame:
    """Plays and listeners by the state in the listener's location and the play's level."""
    p = plays(raw_log)
    return p.groupBy(state_of_location(F.col("location")).alias("state"), "level").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")
    )


def plays_by_platform(raw_log: DataFrame) -> DataFrame:
    """Plays and listeners by platform and browser found in the user agent."""
    p = plays(raw_log)
    return p.groupBy(
        platform(F.col("user_agent")).alias("platform"), browser(F.col("user_agent")).alias("browser")
    ).agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"))


def repeat_listens(raw_log: DataFrame) -> DataFrame:
    """(user, song, artist) played at least twice, with first and last play."""
    p = user_plays(raw_log).where(F.col("song").isNotNull())
    out = p.groupBy("user_id", "song", "artist").agg(
        F.count(F.lit(1)).alias("plays"),
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"),
    )
    return out.where(F.col("plays") >= 2)


def page_status_daily(raw_log: DataFrame) -> DataFrame:
    """Actions per UTC day, page and HTTP status."""
    a = log_actions(raw_log)
    return a.groupBy(F.to_date("event_time").alias("activity_date"), "page", "status").agg(
        F.count(F.lit(1)).alias("rows")
    )


def upgrade_funnel(raw_log: DataFrame) -> DataFrame:
    """Monthly users who viewed the upgrade page, submitted an upgrade, or did both in one session.

    A view converts when a submit follows it in the same session at a larger
    item; per session that is "first view of the month before the last
    submit of the session", so the test is two aggregations and a join on
    (user, session) instead of a pairwise self-join. Other pages are dropped in the scan.
    """
    a = log_actions(raw_log.where(F.col("page").isin("Upgrade", "Submit Upgrade")))
    a = a.where(F.col("user_id").isNotNull()).select(
        "user_id", "session_id", "item_in_session", "page",
        F.year("event_time").alias("year"), F.month("event_time").alias("month"),
    )
    last_submit = (
        a.where(F.col("page") == "Submit Upgrade")
        .groupBy("user_id", "session_id")
        .agg(F.max("item_in_session").alias("_last_submit"))
    )
    first_view = (
        a.where(F.col("page") == "Upgrade")
        .groupBy("year", "month", "user_id", "session_id")
        .agg(F.min("item_in_session").alias("_first_view"))
        .join(last_submit, ["user_id", "session_id"], "left")
        .groupBy("year", "month", "user_id")
        .agg(F.max(F.coalesce(F.col("_first_view") < F.col("_last_submit"), F.lit(False))).alias("_converted"))
    )
    submitted = a.where(F.col("page") == "Submit Upgrade").select("year", "month", "user_id").distinct()
    per_user = (
        first_view.withColumn("_viewed", F.lit(True))
        .join(submitted.withColumn("_submitted", F.lit(True)), ["year", "month", "user_id"], "full")
    )
    out = per_user.groupBy("year", "month").agg(
        F.count_if(F.coalesce("_viewed", F.lit(False))).alias("viewers"),
        F.count_if(F.coalesce("_submitted", F.lit(False))).alias("submitters"),
        F.count_if(F.coalesce("_converted", F.lit(False))).alias("converted"),
    )
    return out.where((F.col("viewers") > 0) | (F.col("submitters") > 0) | (F.col("converted") > 0))


def play_gaps(raw_log: DataFrame) -> DataFrame:
    """Seconds since the previous play of the same session (null for its first play)."""
    p = plays(raw_log).select("session_id", "item_in_session", "ts")
    w = Window.partitionBy("session_id").orderBy("item_in_session")
    return p.select(
        "session_id", "item_in_session",
        F.lag("item_in_session").over(w).alias("prev_item"),
        ((F.col("ts") - F.lag("ts").over(w)) / 1000.0).alias("gap_seconds"),
    )


GAP_MS = 30 * 60 * 1000


def gap_sessions_from_plays(user_ts: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Split each user's plays into sessions separated by more than ``gap_ms`` of silence.

    ``user_ts`` holds one row per play with ``user_id`` and ``ts`` (epoch
    milliseconds). A gap of exactly ``gap_ms`` stays in the session. Rows are
    cut into (user, hour) chunks: gaps and running session starts are
    computed inside a chunk, and each chunk learns the previous chunk's last
    play and last session start from a window over one summary row per chunk.
    So a user holding a third of all plays is spread over as many tasks as
    hours.
    """
    rows = user_ts.select("user_id", "ts", F.floor(F.col("ts") / CHUNK_MS).alias("_chunk"))
    in_chunk = Window.partitionBy("user_id", "_chunk").orderBy("ts")
    rows = rows.withColumn("_prev", F.lag("ts").over(in_chunk))
    by_chunk = Window.partitionBy("user_id").orderBy("_chunk")
    summary = rows.groupBy("user_id", "_chunk").agg(F.max("ts").alias("_last"))
    summary = summary.select(
        "user_id", "_chunk", F.lag("_last").over(by_chunk).alias("_prev_chunk_last")
    )
    rows = rows.join(summary, ["user_id", "_chunk"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_chunk_last"))
    rows = rows.withColumn("_start", F.when(prev.isNull() | (F.col("ts") - prev > gap_ms), F.col("ts")))
    # A range frame includes plays tied on ts, so ties cannot see themselves before their start.
    upto = in_chunk.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_open", F.max("_start").over(upto))
    starts = rows.groupBy("user_id", "_chunk").agg(F.max("_start").alias("_chunk_start"))
    carried = starts.select(
        "user_id", "_chunk",
        F.max("_chunk_start").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"),
    )
    rows = rows.join(carried, ["user_id", "_chunk"])
    session = F.coalesce(F.col("_open"), F.col("_carried"))
    out = rows.groupBy("user_id", session.alias("_session")).agg(
        F.max("ts").alias("_end"), F.count(F.lit(1)).alias("plays")
    )
    return out.select(
        "user_id",
        F.timestamp_millis("_session").alias("session_start"),
        F.timestamp_millis("_end").alias("session_end"),
        "plays",
    )


def join_gap_sessions(sessions: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Make one session of those of a user that overlap or lie at most ``gap_ms`` apart; their plays are added up."""
    by_user = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    before = F.max("session_end").over(by_user.rowsBetween(Window.unboundedPreceding, -1))
    opens = before.isNull() | (F.unix_millis("session_start") - F.unix_millis(before) > gap_ms)
    return (
        sessions.withColumn("_session", F.sum(opens.cast("int")).over(by_user))
        .groupBy("user_id", "_session")
        .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("plays").alias("plays"))
        .drop("_session")
    )


def gap_sessions(raw_log: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Gap-based listening sessions over the whole log (plays with a user)."""
    return gap_sessions_from_plays(user_plays(raw_log).select("user_id", "ts"), gap_ms)


def monthly_listener_churn(raw_log: DataFrame) -> DataFrame:
    """Per month: listeners with a play, how many also play the next month, and the churn rate.

    The last month of the log has no next month to look at, so its retained
    count and churn rate are null. One row per (user, month) is kept before
    the self-join, so the join key (user, month) has no hot value.
    """
    months = user_plays(raw_log).select(
        "user_id", (F.year("start_time") * 12 + F.month("start_time") - 1).alias("_m")
    ).distinct()
    last = months.agg(F.max("_m")).scalar()
    nxt = months.select("user_id", (F.col("_m") - 1).alias("_m"), F.lit(True).alias("_back"))
    per_month = months.join(nxt, ["user_id", "_m"], "left").groupBy("_m").agg(
        F.count(F.lit(1)).alias("listeners"), F.count("_back").alias("_retained")
    )
    is_last = F.col("_m") == last
    return per_month.select(
        (F.col("_m") / 12).cast("int").alias("year"),
        (F.col("_m") % 12 + 1).cast("int").alias("month"),
        "listeners",
        F.when(~is_last, F.col("_retained")).alias("retained_next_month"),
        F.when(~is_last, 1 - F.col("_retained") / F.col("listeners")).alias("churn_rate"),
    )


def artist_reach_by_state(raw_log: DataFrame) -> DataFrame:
    """Plays and distinct listeners of each artist per listener state (null state kept)."""
    p = plays(raw_log).where(F.col("artist").isNotNull())
    return p.groupBy("artist", state_of_location(F.col("location")).alias("state")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")
    )


def session_funnel_pages(raw_log: DataFrame) -> DataFrame:
    """How listeners reach music: the page path of each session up to its first play, counted.

    Only sessions with a play count. ``path`` joins the pages before the
    first play in item order with ' > ' (empty when the session opens with a
    play). Each session contributes only its pre-play actions, so the list
    built per session is short; sessions are the group key, not users, so the
    heaviest listener is spread over all of their sessions.
    """
    a = log_actions(raw_log).select("session_id", "item_in_session", "page")
    first_play = (
        a.where(F.col("page") == PLAY_PAGE)
        .groupBy("session_id")
        .agg(F.min("item_in_session").alias("_first"))
    )
    before = a.join(first_play, "session_id").where(F.col("item_in_session") < F.col("_first"))
    paths = before.groupBy("session_id").agg(
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("item_in_session", "page"))), lambda x: x["page"]),
            " > ",
        ).alias("path")
    )
    per_session = first_play.join(paths, "session_id", "left").select(
        "session_id", F.coalesce("path", F.lit("")).alias("path")
    )
    total = first_play.agg(F.count(F.lit(1))).scalar()
    return per_session.groupBy("path").agg(F.count(F.lit(1)).alias("sessions")).select(
        "path", "sessions", (F.col("sessions") / total).alias("share")
    )


DAY_MS, MINUTE_MS = 86_400_000, 60_000


def peak_concurrent_sessions(raw_log: DataFrame) -> DataFrame:
    """Per UTC date, the sessions open on it, the most open at once and the first moment of that.

    A session is open from its first to its last row. Openings and closings are summed up
    within each minute first and then over the minutes of a date, so no task sorts a whole day.
    """
    spans = raw_log.groupBy("sessionId").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    day = F.explode(F.sequence(F.floor(F.col("first") / DAY_MS), F.floor(F.col("last") / DAY_MS)))
    daily = spans.withColumn("day", day).select(
        "day", F.greatest("first", F.col("day") * DAY_MS).alias("opens"), (F.col("last") + 1).alias("closes")
    )
    changes = daily.select("day", F.inline(F.array(
        F.struct(F.col("opens").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("opened")),
        F.struct(F.col("closes").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("opened")),
    ))).where(F.col("at") < (F.col("day") + 1) * DAY_MS)
    minute = F.floor(F.col("at") / MINUTE_MS).alias("minute")
    moments = changes.groupBy("day", minute, "at").agg(F.sum("change").alias("change"), F.sum("opened").alias("opened"))
    within = Window.partitionBy("day", "minute").orderBy("at")
    minutes = moments.withColumn("open", F.sum("change").over(within)).groupBy("day", "minute").agg(
        F.sum("change").alias("change"), F.sum("opened").alias("opened"), F.min(F.struct(-F.col("open"), "at")).alias("top")
    )
    before = F.sum("change").over(Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1))
    top = F.struct((F.col("top")["col1"] - F.coalesce("before", F.lit(0))).alias("fewer"), F.col("top")["at"].alias("at"))
    return minutes.withColumn("before", before).groupBy("day").agg(F.sum("opened").alias("sessions"), F.min(top).alias("top")).select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("date"), "sessions",
        (-F.col("top")["fewer"]).alias("peak_sessions"), F.timestamp_millis(F.col("top")["at"]).alias("peak_at"),
    )
