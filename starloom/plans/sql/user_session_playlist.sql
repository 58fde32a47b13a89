WITH extract AS (
  SELECT nullif(artist, '') AS artist, nullif(firstName, '') AS first_name, nullif(lastName, '') AS last_name,
         TRY_CAST(nullif(itemInSession, '') AS INTEGER) AS item_in_session,
         TRY_CAST(nullif(sessionId, '') AS INTEGER) AS session_id,
         TRY_CAST(nullif(userId, '') AS INTEGER) AS user_id,
         TRY_CAST(nullif(length, '') AS DOUBLE) AS length, nullif(song, '') AS song,
         CAST(TRY_CAST(nullif(ts, '') AS DOUBLE) AS BIGINT) AS ts, source_file
  FROM listen_csv WHERE artist <> ''
),
u AS (
  SELECT * FROM extract WHERE user_id = 77 AND session_id IS NOT NULL AND item_in_session IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, session_id, item_in_session
    ORDER BY source_file, artist NULLS FIRST, song NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST) = 1)
SELECT item_in_session, artist AS artist_name, song, first_name, last_name FROM u
WHERE session_id = (SELECT min(session_id) FROM u) ORDER BY item_in_session
