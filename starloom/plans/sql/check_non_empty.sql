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
match_keys AS (
  SELECT title, artist_name, duration,
         first(song_id ORDER BY song_id, artist_id) AS song_id,
         first(artist_id ORDER BY song_id, artist_id) AS artist_id,
         count(DISTINCT song_id || '|' || artist_id) AS candidates
  FROM song_files
  WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL
  GROUP BY title, artist_name, duration
),
fact AS (
  SELECT md5(CAST(p.session_id AS VARCHAR) || '|' || CAST(p.item_in_session AS VARCHAR) || '|'
             || strftime(p.start_time, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
         p.start_time, p.user_id, p.level, k.song_id, k.artist_id, p.session_id, p.item_in_session,
         p.location, p.user_agent, year(p.start_time) AS year, month(p.start_time) AS month
  FROM plays p LEFT JOIN match_keys k
    ON p.song = k.title AND p.artist = k.artist_name AND p.length = k.duration
),
users AS (
  SELECT user_id,
         (list(first_name ORDER BY ts, session_id, item_in_session))[1] AS first_name,
         (list(last_name ORDER BY ts, session_id, item_in_session))[1] AS last_name,
         (list(gender ORDER BY ts, session_id, item_in_session))[1] AS gender,
         (list(level ORDER BY ts DESC, session_id DESC, item_in_session DESC))[1] AS level
  FROM plays WHERE user_id IS NOT NULL GROUP BY user_id
),
songs AS (
  SELECT song_id, title, artist_id, year, duration FROM song_files
  QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY source_file, line_no) = 1
),
artists AS (
  SELECT artist_id, artist_name AS name, artist_location AS location,
         artist_latitude AS latitude, artist_longitude AS longitude FROM song_files
  QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY song_id, source_file, line_no) = 1
)
SELECT t AS table_name, 'non_empty' AS check_name, CAST(NULL AS VARCHAR) AS column_name, n AS observed, n > 0 AS passed
FROM (SELECT 'songplays' AS t, (SELECT count(*) FROM fact) AS n
      UNION ALL SELECT 'users', (SELECT count(*) FROM users)
      UNION ALL SELECT 'songs', (SELECT count(*) FROM songs)
      UNION ALL SELECT 'artists', (SELECT count(*) FROM artists)
      UNION ALL SELECT 'time', (SELECT count(DISTINCT start_time) FROM plays))
