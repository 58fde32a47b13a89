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
spells AS (
  SELECT user_id, level, first_name, last_name, ts,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY ts, session_id, item_in_session) AS INTEGER) AS spell_no,
         lead(ts) OVER (PARTITION BY user_id ORDER BY ts, session_id, item_in_session) AS next_ts
  FROM (
    SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY ts, session_id, item_in_session) AS prev_level,
              row_number() OVER (PARTITION BY user_id ORDER BY ts, session_id, item_in_session) AS pos
    FROM actions WHERE user_id IS NOT NULL)
  WHERE pos = 1 OR prev_level IS DISTINCT FROM level
)
SELECT year(make_timestamp(ts * 1000)) AS year, month(make_timestamp(ts * 1000)) AS month,
       count(*) FILTER (WHERE level = 'paid' AND prev = 'free') AS upgrades,
       count(*) FILTER (WHERE level = 'free' AND prev = 'paid') AS downgrades,
       count(*) FILTER (WHERE NOT (coalesce(level = 'paid' AND prev = 'free', false) OR coalesce(level = 'free' AND prev = 'paid', false))) AS other_changes
FROM (SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY spell_no) AS prev FROM spells)
WHERE spell_no >= 2 GROUP BY 1, 2
