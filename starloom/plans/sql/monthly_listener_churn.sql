WITH plays AS (
  -- one row per (sessionId, itemInSession, ts) among NextSong rows: the line delivered first
  SELECT artist, auth, firstName AS first_name, gender, CAST(itemInSession AS INTEGER) AS item_in_session,
    lastName AS last_name, length, level, location, method, page, CAST(sessionId AS INTEGER) AS session_id,
    song, CAST(status AS INTEGER) AS status, ts, userAgent AS user_agent,
    CASE WHEN userId = '' THEN NULL ELSE TRY_CAST(userId AS INTEGER) END AS user_id,
    make_timestamp((ts // 1000) * 1000000) AS start_time, make_timestamp(ts * 1000) AS event_time, source_file
  FROM (SELECT *, row_number() OVER () AS line_pos FROM listen_log) WHERE page = 'NextSong'
  QUALIFY row_number() OVER (PARTITION BY sessionId, itemInSession, ts ORDER BY source_file, line_pos) = 1
),
m AS (SELECT DISTINCT user_id, year(start_time) * 12 + month(start_time) - 1 AS m FROM plays WHERE user_id IS NOT NULL),
last AS (SELECT max(m) AS last FROM m),
per AS (SELECT a.m, count(*) AS listeners, count(b.user_id) AS retained
        FROM m a LEFT JOIN m b ON b.user_id = a.user_id AND b.m = a.m + 1 GROUP BY a.m)
SELECT CAST(per.m // 12 AS INTEGER) AS year, CAST(per.m % 12 + 1 AS INTEGER) AS month, listeners,
       CASE WHEN per.m <> last.last THEN retained END AS retained_next_month,
       CASE WHEN per.m <> last.last THEN 1 - retained / listeners END AS churn_rate
FROM per, last
