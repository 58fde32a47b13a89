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
songs AS (
  SELECT song_id, title, artist_id, year, duration FROM song_files
  QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY source_file, line_no) = 1
),
artists AS (
  SELECT artist_id, artist_name AS name, artist_location AS location,
         artist_latitude AS latitude, artist_longitude AS longitude FROM song_files
  QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY song_id, source_file, line_no) = 1
)
SELECT p.start_time, p.user_id, p.level, s.song_id, s.artist_id, p.session_id, p.item_in_session, p.location,
       a.location AS artist_location, p.user_agent, year(p.start_time) AS year, month(p.start_time) AS month
FROM plays p JOIN songs s ON p.song = s.title JOIN artists a ON a.artist_id = s.artist_id AND p.artist = a.name
