WITH plays AS (
  SELECT DISTINCT userId, sessionId, itemInSession, ts, song, artist, length FROM listen_log WHERE page = 'NextSong'
), missing AS (
  SELECT song, artist, count(*) AS plays, count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
  FROM plays p
  WHERE NOT EXISTS (SELECT 1 FROM song_files f WHERE f.title = p.song AND f.artist_name = p.artist AND f.duration = p.length)
  GROUP BY ALL
)
SELECT song, artist, plays, listeners,
       CASE WHEN EXISTS (SELECT 1 FROM song_files f WHERE f.title = m.song AND f.artist_name = m.artist) THEN 'length'
            WHEN EXISTS (SELECT 1 FROM song_files f WHERE f.title = m.song) THEN 'artist'
            ELSE 'title' END AS mismatch
FROM missing m
