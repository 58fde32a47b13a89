WITH extract AS (
  SELECT nullif(artist, '') AS artist, nullif(firstName, '') AS first_name, nullif(lastName, '') AS last_name,
         TRY_CAST(nullif(itemInSession, '') AS INTEGER) AS item_in_session,
         TRY_CAST(nullif(sessionId, '') AS INTEGER) AS session_id,
         TRY_CAST(nullif(userId, '') AS INTEGER) AS user_id,
         TRY_CAST(nullif(length, '') AS DOUBLE) AS length, nullif(song, '') AS song,
         CAST(TRY_CAST(nullif(ts, '') AS DOUBLE) AS BIGINT) AS ts, source_file
  FROM listen_csv WHERE artist <> ''
)
SELECT session_id, item_in_session, artist_name, song, song_length FROM (
  SELECT session_id, item_in_session, artist AS artist_name, song, length AS song_length FROM extract
  WHERE session_id IS NOT NULL AND item_in_session IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id, item_in_session
    ORDER BY source_file DESC, user_id DESC NULLS LAST, artist DESC NULLS LAST, song DESC NULLS LAST, length DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST) = 1)
ORDER BY session_id, item_in_session LIMIT 1
