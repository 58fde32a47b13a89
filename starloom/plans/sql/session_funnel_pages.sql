WITH actions AS (
  -- one row per (sessionId, itemInSession, ts): the line delivered first
  SELECT artist, auth, firstName AS first_name, gender, CAST(itemInSession AS INTEGER) AS item_in_session,
    lastName AS last_name, length, level, location, method, page, CAST(sessionId AS INTEGER) AS session_id,
    song, CAST(status AS INTEGER) AS status, ts, userAgent AS user_agent,
    CASE WHEN userId = '' THEN NULL ELSE TRY_CAST(userId AS INTEGER) END AS user_id,
    make_timestamp((ts // 1000) * 1000000) AS start_time, make_timestamp(ts * 1000) AS event_time, source_file
  FROM (SELECT *, row_number() OVER () AS line_pos FROM listen_log)
  QUALIFY row_number() OVER (PARTITION BY sessionId, itemInSession, ts ORDER BY source_file, line_pos) = 1
),
first_play AS (SELECT session_id, min(item_in_session) AS first FROM actions WHERE page = 'NextSong' GROUP BY ALL),
paths AS (SELECT a.session_id, string_agg(a.page, ' > ' ORDER BY a.item_in_session) AS path
          FROM actions a JOIN first_play f USING (session_id) WHERE a.item_in_session < f.first GROUP BY ALL),
per AS (SELECT f.session_id, coalesce(p.path, '') AS path FROM first_play f LEFT JOIN paths p USING (session_id))
SELECT path, count(*) AS sessions, count(*) / (SELECT count(*) FROM first_play) AS share FROM per GROUP BY path
