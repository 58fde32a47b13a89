WITH listed AS (
  SELECT title, artist_name, min(song_id) AS song_id, true AS in_catalog FROM song_files GROUP BY ALL
)
SELECT * FROM listed
UNION ALL
SELECT DISTINCT song, artist, md5(song || '|' || artist), false
FROM listen_log l
WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM listed WHERE title = l.song AND artist_name = l.artist)
