-- Share of each song's plays that end early because the session's next play starts.
WITH starts AS (
  SELECT sessionId, itemInSession, min(ts) AS start FROM listen_log WHERE page = 'NextSong' GROUP BY ALL
), plays AS (
  SELECT DISTINCT sessionId, itemInSession, ts, song, artist, length FROM listen_log
  WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL
), judged AS (
  SELECT p.*, (SELECT arg_min(s.start, s.itemInSession) FROM starts s
               WHERE s.sessionId = p.sessionId AND s.itemInSession > p.itemInSession) AS next_start
  FROM plays p
)
SELECT song, artist, count(*) AS judged_plays, count_if((next_start - ts) / 1000 < length) AS skipped,
       count_if((next_start - ts) / 1000 < length) / count(*) AS skip_rate
FROM judged WHERE next_start IS NOT NULL GROUP BY ALL
