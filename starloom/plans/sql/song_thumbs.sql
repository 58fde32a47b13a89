-- Plays, thumbs up and thumbs down of each song; a thumb counts for the nearest earlier play of its session.
WITH plays AS (
  SELECT DISTINCT sessionId, itemInSession, ts, song, artist FROM listen_log
  WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
), thumbs AS (
  SELECT DISTINCT sessionId, itemInSession, ts, page FROM listen_log WHERE page IN ('Thumbs Up', 'Thumbs Down')
), placed AS (
  SELECT t.*, (SELECT max(p.itemInSession) FROM listen_log p
               WHERE p.page = 'NextSong' AND p.sessionId = t.sessionId AND p.itemInSession < t.itemInSession) AS heard_at
  FROM thumbs t
), credited AS (
  SELECT song, artist, count_if(page = 'Thumbs Up') AS up, count_if(page = 'Thumbs Down') AS down
  FROM placed t JOIN (SELECT DISTINCT sessionId, itemInSession, song, artist FROM plays) p
    ON p.sessionId = t.sessionId AND p.itemInSession = t.heard_at
  GROUP BY ALL
)
SELECT song, artist, p.n AS plays, coalesce(up, 0) AS thumbs_up, coalesce(down, 0) AS thumbs_down,
       CASE WHEN up + down > 0 THEN up / (up + down) END AS approval
FROM (SELECT song, artist, count(*) AS n FROM plays GROUP BY ALL) p LEFT JOIN credited USING (song, artist)
