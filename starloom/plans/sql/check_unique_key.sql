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
fanout AS (
  SELECT p.*, c.song_id, c.artist_id
  FROM plays p LEFT JOIN song_files c
    ON p.song = c.title AND p.artist = c.artist_name AND round(p.length) = round(c.duration)
),
hashed AS (
  SELECT md5(CAST(session_id AS VARCHAR) || strftime(start_time, '%Y-%m-%d %H:%M:%S')) AS songplay_id FROM fanout
)
SELECT table_name, 'unique_key' AS check_name, column_name, observed, observed = 0 AS passed FROM (
SELECT 'city_payments' AS table_name, 'city_code,year_month' AS column_name, (SELECT count(*) FROM (SELECT city_code, year_month FROM city_payments WHERE city_code IS NOT NULL AND year_month IS NOT NULL GROUP BY ALL HAVING count(*) > 1)) AS observed
UNION ALL SELECT 'benefit_breakdown' AS table_name, 'city_code,year_month' AS column_name, (SELECT count(*) FROM (SELECT city_code, year_month FROM benefit_breakdown WHERE city_code IS NOT NULL AND year_month IS NOT NULL GROUP BY ALL HAVING count(*) > 1)) AS observed
UNION ALL SELECT 'city_pledges' AS table_name, 'city_code,year' AS column_name, (SELECT count(*) FROM (SELECT city_code, year FROM city_pledges WHERE city_code IS NOT NULL AND year IS NOT NULL GROUP BY ALL HAVING count(*) > 1)) AS observed
UNION ALL SELECT 'song_files' AS table_name, 'song_id' AS column_name, (SELECT count(*) FROM (SELECT song_id FROM song_files WHERE song_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1)) AS observed
UNION ALL SELECT 'songplays_hashed', 'songplay_id', (SELECT count(*) FROM (SELECT songplay_id FROM hashed GROUP BY ALL HAVING count(*) > 1)))
