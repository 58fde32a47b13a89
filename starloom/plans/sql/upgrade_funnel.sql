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
a AS (SELECT *, year(event_time) AS year, month(event_time) AS month FROM actions WHERE user_id IS NOT NULL),
v AS (SELECT DISTINCT year, month, user_id FROM a WHERE page = 'Upgrade'),
s AS (SELECT DISTINCT year, month, user_id FROM a WHERE page = 'Submit Upgrade'),
c AS (SELECT DISTINCT x.year, x.month, x.user_id FROM a x JOIN a y
        ON x.session_id = y.session_id AND x.user_id = y.user_id AND y.item_in_session > x.item_in_session
      WHERE x.page = 'Upgrade' AND y.page = 'Submit Upgrade'),
m AS (SELECT year, month FROM v UNION SELECT year, month FROM s)
SELECT m.year, m.month,
       (SELECT count(*) FROM v WHERE v.year = m.year AND v.month = m.month) AS viewers,
       (SELECT count(*) FROM s WHERE s.year = m.year AND s.month = m.month) AS submitters,
       (SELECT count(*) FROM c WHERE c.year = m.year AND c.month = m.month) AS converted
FROM m
