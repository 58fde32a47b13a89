WITH match_keys AS (
  SELECT title, artist_name, duration, min({'song_id': song_id, 'artist_id': artist_id}) AS ids
  FROM song_files
  WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL
  GROUP BY title, artist_name, duration
), plays AS (
  -- all lines of a play count: they may name different songs
  SELECT l.sessionId, l.itemInSession, make_timestamp((l.ts // 1000) * 1000000) AS start_time, min(k.ids) AS ids
  FROM listen_log l LEFT JOIN match_keys k ON l.song = k.title AND l.artist = k.artist_name AND l.length = k.duration
  WHERE l.page = 'NextSong'
  GROUP BY ALL
)
SELECT md5(CAST(sessionId AS VARCHAR) || '|' || CAST(itemInSession AS VARCHAR) || '|'
           || strftime(start_time, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       start_time, ids.song_id AS song_id, ids.artist_id AS artist_id
FROM plays
