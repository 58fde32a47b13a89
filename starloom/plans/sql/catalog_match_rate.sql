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
)
SELECT CAST(f.start_time AS DATE) AS play_date, count(*) AS plays, count(f.song_id) AS exact_matched,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM song_files c WHERE c.title = p.song AND c.artist_name = p.artist
                                      AND round(c.duration) = round(p.length))) AS rounded_matched,
       count(f.song_id) / count(*) AS exact_rate
FROM plays p JOIN fact f USING (session_id, item_in_session, start_time)
GROUP BY 1
