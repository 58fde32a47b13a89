WITH actions AS (
  -- one row per (sessionId, itemInSession, ts): the line delivered first
  SELECT artist, auth, firstName AS first_name, gender, CAST(itemInSession AS INTEGER) AS item_in_session,
    lastName AS last_name, length, level, location, method, page, CAST(sessionId AS INTEGER) AS session_id,
    song, CAST(status AS INTEGER) AS status, ts, userAgent AS user_agent,
    CASE WHEN userId = '' THEN NULL ELSE TRY_CAST(userId AS INTEGER) END AS user_id,
    make_timestamp((ts // 1000) * 1000000) AS start_time, make_timestamp(ts * 1000) AS event_time, source_file
  FROM (SELECT *, row_number() OVER () AS line_pos FROM listen_log)
  QUALIFY row_number() OVER (PARTITION BY sessionId, itemInSession, ts ORDER BY source_file, line_pos) = 1
)
SELECT session_id, min(user_id) AS user_id, make_timestamp(min(ts) * 1000) AS first_ts,
       make_timestamp(max(ts) * 1000) AS last_ts, (max(ts) - min(ts)) / 1000.0 AS duration_seconds,
       count(*) AS actions, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT CASE WHEN page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL THEN song || chr(1) || artist END) AS distinct_songs,
       coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0.0) AS listened_seconds,
       bool_or(page = 'Cancellation Confirmation') AS cancelled
FROM actions GROUP BY session_id
