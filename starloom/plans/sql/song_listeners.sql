WITH extract AS (
  SELECT nullif(artist, '') AS artist, nullif(firstName, '') AS first_name, nullif(lastName, '') AS last_name,
         TRY_CAST(nullif(itemInSession, '') AS INTEGER) AS item_in_session,
         TRY_CAST(nullif(sessionId, '') AS INTEGER) AS session_id,
         TRY_CAST(nullif(userId, '') AS INTEGER) AS user_id,
         TRY_CAST(nullif(length, '') AS DOUBLE) AS length, nullif(song, '') AS song,
         CAST(TRY_CAST(nullif(ts, '') AS DOUBLE) AS BIGINT) AS ts, source_file
  FROM listen_csv WHERE artist <> ''
),
top AS (SELECT song FROM extract WHERE song IS NOT NULL GROUP BY song ORDER BY count(*) DESC, song LIMIT 1)
SELECT user_id, first_name, last_name FROM extract WHERE user_id IS NOT NULL AND song = (SELECT song FROM top)
QUALIFY row_number() OVER (PARTITION BY song, user_id ORDER BY source_file, ts NULLS FIRST, session_id NULLS FIRST, item_in_session NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST) = 1
