WITH held AS (
  SELECT DISTINCT sessionId, song, artist FROM listen_log WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
), total AS (SELECT count(DISTINCT sessionId) AS n FROM held),
alone AS (SELECT song, artist, count(*) AS sessions FROM held GROUP BY ALL),
pairs AS (
  SELECT a.song, a.artist, b.song AS with_song, b.artist AS with_artist, count(*) AS sessions
  FROM held a JOIN held b ON a.sessionId = b.sessionId AND (a.song <> b.song OR a.artist <> b.artist)
  GROUP BY ALL HAVING count(*) * 100 >= (SELECT n FROM total)
)
SELECT p.song, p.artist, with_song, with_artist, p.sessions, p.sessions / a.sessions AS confidence,
       (p.sessions / a.sessions) / (b.sessions / n) AS lift
FROM pairs p JOIN alone a ON a.song = p.song AND a.artist = p.artist
JOIN alone b ON b.song = with_song AND b.artist = with_artist, total
