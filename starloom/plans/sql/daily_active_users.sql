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
SELECT CAST(event_time AS DATE) AS activity_date, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (WHERE page = 'NextSong') AS playing_users,
       count(DISTINCT user_id) FILTER (WHERE level = 'paid') AS paid_users,
       count(DISTINCT session_id) AS sessions, count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM actions GROUP BY 1
