"""Declared schemas of the raw inputs and of the staged and served tables.

Raw schemas keep the names and types of the files as delivered, so reads
never need schema inference. Staged schemas are the typed, snake-case forms
every later step works from.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# One JSON object per page action, as written in the daily log files.
LISTEN_LOG_RAW = _struct(
    ("artist", S), ("auth", S), ("firstName", S), ("gender", S), ("itemInSession", L),
    ("lastName", S), ("length", D), ("level", S), ("location", S), ("method", S),
    ("page", S), ("registration", D), ("sessionId", L), ("song", S), ("status", L),
    ("ts", L), ("userAgent", S), ("userId", S),
)

# The daily CSV files: the same actions without userAgent, every field text.
LISTEN_CSV_COLUMNS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
    "level", "location", "method", "page", "registration", "sessionId", "song",
    "status", "ts", "userId",
]
LISTEN_CSV_RAW = _struct(*[(c, S) for c in LISTEN_CSV_COLUMNS])

# One catalog record: a song and its artist.
SONG_FILE_RAW = _struct(
    ("num_songs", I), ("artist_id", S), ("artist_latitude", D), ("artist_longitude", D),
    ("artist_location", S), ("artist_name", S), ("song_id", S), ("title", S),
    ("duration", D), ("year", I),
)

# Typed, snake-case page actions.
STAGED_EVENTS = _struct(
    ("artist", S), ("auth", S), ("first_name", S), ("gender", S), ("item_in_session", I),
    ("last_name", S), ("length", D), ("level", S), ("location", S), ("method", S),
    ("page", S), ("registration", L), ("session_id", I), ("song", S), ("status", I),
    ("ts", L), ("user_agent", S), ("user_id", I), ("source_file", S),
)

STAGED_CSV_EVENTS = T.StructType([f for f in STAGED_EVENTS.fields if f.name != "user_agent"])

STAGED_SONGS = T.StructType(list(SONG_FILE_RAW.fields) + [T.StructField("source_file", S, True)])

CITY_PAYMENTS = _struct(
    ("city_code", I), ("year_month", I), ("family_count", I), ("city_expenses", L),
)

BENEFIT_COUNTS = [
    "basic_benefits", "variable_benefits", "youngling_benefits",
    "nutriz_benefits", "pregnancy_benefits", "poverty_benefits",
]
BENEFIT_BREAKDOWN = _struct(
    ("city_code", I), ("state_iso", S), ("year_month", I), *[(c, I) for c in BENEFIT_COUNTS]
)

CITY_PLEDGES = _struct(
    ("city_code", I), ("year", I), ("pledged_families", I), ("pledged_budget", L),
)

# Served star tables.
SONGPLAYS = _struct(
    ("songplay_id", S), ("start_time", T.TimestampType()), ("user_id", I), ("level", S),
    ("song_id", S), ("artist_id", S), ("session_id", I), ("item_in_session", I),
    ("location", S), ("user_agent", S), ("year", I), ("month", I),
)
USERS = _struct(("user_id", I), ("first_name", S), ("last_name", S), ("gender", S), ("level", S))
SONGS = _struct(("song_id", S), ("title", S), ("artist_id", S), ("year", I), ("duration", D))
SONG_LIST = _struct(("title", S), ("artist_name", S), ("song_id", S), ("in_catalog", T.BooleanType()))
ARTISTS = _struct(("artist_id", S), ("name", S), ("location", S), ("latitude", D), ("longitude", D))
TIME = _struct(
    ("start_time", T.TimestampType()), ("hour", I), ("day", I), ("week", I),
    ("month", I), ("year", I), ("weekday", I),
)

# What streams keep: first arrivals of actions, hourly figures, users with the plays they stem from, and sessions.
STORED_ACTIONS = _struct(
    ("session_id", I), ("item_in_session", I), ("ts", L), ("user_id", I), ("page", S), ("level", S),
    ("song", S), ("artist", S), ("length", D), ("source_file", S),
)
HOURLY_PLAYS = _struct(("window_start", T.TimestampType()), ("plays", L), ("listeners", L))
_SEEN = _struct(("ts", L), ("session_id", I), ("item_in_session", I))
USER_ORDERS = T.StructType([*USERS.fields, *_struct(("first_seen", _SEEN), ("last_seen", _SEEN)).fields])
GAP_SESSIONS = _struct(
    ("user_id", I), ("session_start", T.TimestampType()), ("session_end", T.TimestampType()), ("plays", L),
)

# Result rows of every data-quality check.
CHECK_RESULT = _struct(
    ("table_name", S), ("check_name", S), ("column_name", S), ("observed", L),
    ("passed", T.BooleanType()),
)
