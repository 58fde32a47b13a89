WITH match_keys AS (
  SELECT title, artist_name, duration,
         first(song_id ORDER BY song_id, artist_id) AS song_id,
         first(artist_id ORDER BY song_id, artist_id) AS artist_id,
         count(DISTINCT song_id || '|' || artist_id) AS candidates
  FROM song_files
  WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL
  GROUP BY title, artist_name, duration
)
SELECT * FROM match_keys
