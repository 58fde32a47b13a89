WITH plays AS (
  SELECT DISTINCT CAST(userId AS INTEGER) AS user_id, sessionId, itemInSession, ts FROM listen_log
  WHERE page = 'NextSong' AND userId <> ''
), slots AS (
  SELECT user_id, CAST(isodow(make_timestamp(ts * 1000)) - 1 AS INTEGER) AS weekday,
         CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour, count(*) AS slot_plays
  FROM plays GROUP BY ALL
)
SELECT user_id, weekday, hour, slot_plays, CAST(sum(slot_plays) OVER (PARTITION BY user_id) AS BIGINT) AS plays
FROM slots
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY slot_plays DESC, weekday, hour) = 1
