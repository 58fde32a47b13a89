SELECT artist, auth, firstName AS first_name, gender, CAST(itemInSession AS INTEGER) AS item_in_session,
       lastName AS last_name, length, level, location, method, page, CAST(registration AS BIGINT) AS registration,
       CAST(sessionId AS INTEGER) AS session_id, song, CAST(status AS INTEGER) AS status, ts,
       userAgent AS user_agent, CASE WHEN userId = '' THEN NULL ELSE CAST(userId AS INTEGER) END AS user_id,
       source_file
FROM listen_log
