WITH plays AS (
  -- one row per (sessionId, itemInSession, ts) among NextSong rows: the line delivered first
  SELECT artist, auth, firstName AS first_name, gender, CAST(itemInSession AS INTEGER) AS item_in_session,
    lastName AS last_name, length, level, location, method, page, CAST(sessionId AS INTEGER) AS session_id,
    song, CAST(status AS INTEGER) AS status, ts, userAgent AS user_agent,
    CASE WHEN userId = '' THEN NULL ELSE TRY_CAST(userId AS INTEGER) END AS user_id,
    make_timestamp((ts // 1000) * 1000000) AS start_time, make_timestamp(ts * 1000) AS event_time, source_file
  FROM (SELECT *, row_number() OVER () AS line_pos FROM listen_log) WHERE page = 'NextSong'
  QUALIFY row_number() OVER (PARTITION BY sessionId, itemInSession, ts ORDER BY source_file, line_pos) = 1
)
SELECT CASE WHEN user_agent IS NULL THEN 'Unknown' WHEN contains(user_agent, 'iPhone') THEN 'iPhone'
            WHEN contains(user_agent, 'iPad') THEN 'iPad' WHEN contains(user_agent, 'Macintosh') THEN 'Mac'
            WHEN contains(user_agent, 'Windows') THEN 'Windows' WHEN contains(user_agent, 'Linux') THEN 'Linux'
            ELSE 'Other' END AS platform,
       CASE WHEN user_agent IS NULL THEN 'Unknown' WHEN contains(user_agent, 'Firefox') THEN 'Firefox'
            WHEN contains(user_agent, 'Chrome') THEN 'Chrome' WHEN contains(user_agent, 'Safari') THEN 'Safari'
            ELSE 'Other' END AS browser,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM plays GROUP BY 1, 2
