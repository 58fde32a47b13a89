SELECT *, observed = 0 AS passed FROM (
SELECT 'listen_csv' AS table_name, 'castable' AS check_name, 'itemInSession' AS column_name, count(*) FILTER (WHERE itemInSession IS NOT NULL AND itemInSession <> '' AND (NOT regexp_full_match(itemInSession, '[+-]?[0-9]+') OR TRY_CAST(itemInSession AS INTEGER) IS NULL)) AS observed FROM listen_csv
UNION ALL SELECT 'listen_csv' AS table_name, 'castable' AS check_name, 'sessionId' AS column_name, count(*) FILTER (WHERE sessionId IS NOT NULL AND sessionId <> '' AND (NOT regexp_full_match(sessionId, '[+-]?[0-9]+') OR TRY_CAST(sessionId AS INTEGER) IS NULL)) AS observed FROM listen_csv
UNION ALL SELECT 'listen_csv' AS table_name, 'castable' AS check_name, 'status' AS column_name, count(*) FILTER (WHERE status IS NOT NULL AND status <> '' AND (NOT regexp_full_match(status, '[+-]?[0-9]+') OR TRY_CAST(status AS INTEGER) IS NULL)) AS observed FROM listen_csv
UNION ALL SELECT 'listen_csv' AS table_name, 'castable' AS check_name, 'userId' AS column_name, count(*) FILTER (WHERE userId IS NOT NULL AND userId <> '' AND (NOT regexp_full_match(userId, '[+-]?[0-9]+') OR TRY_CAST(userId AS INTEGER) IS NULL)) AS observed FROM listen_csv
UNION ALL SELECT 'listen_csv', 'castable', 'length', count(*) FILTER (WHERE length IS NOT NULL AND length <> '' AND TRY_CAST(length AS DOUBLE) IS NULL) FROM listen_csv
UNION ALL SELECT 'listen_csv', 'castable', 'ts', count(*) FILTER (WHERE ts IS NOT NULL AND ts <> '' AND (TRY_CAST(ts AS DOUBLE) IS NULL OR TRY_CAST(ts AS DOUBLE) <> floor(TRY_CAST(ts AS DOUBLE)))) FROM listen_csv
UNION ALL SELECT 'listen_csv', 'castable', 'registration', count(*) FILTER (WHERE registration IS NOT NULL AND registration <> '' AND (TRY_CAST(registration AS DOUBLE) IS NULL OR TRY_CAST(registration AS DOUBLE) <> floor(TRY_CAST(registration AS DOUBLE)))) FROM listen_csv
UNION ALL SELECT 'song_files', 'max_length_256', 'title', count(*) FILTER (WHERE length(title) > 256) FROM song_files
UNION ALL SELECT 'song_files', 'max_length_256', 'artist_name', count(*) FILTER (WHERE length(artist_name) > 256) FROM song_files
UNION ALL SELECT 'song_files', 'max_length_256', 'artist_location', count(*) FILTER (WHERE length(artist_location) > 256) FROM song_files
UNION ALL SELECT 'listen_log', 'max_length_256', 'artist', count(*) FILTER (WHERE length(artist) > 256) FROM listen_log
UNION ALL SELECT 'listen_log', 'max_length_256', 'song', count(*) FILTER (WHERE length(song) > 256) FROM listen_log
UNION ALL SELECT 'listen_log', 'max_length_256', 'location', count(*) FILTER (WHERE length(location) > 256) FROM listen_log
UNION ALL SELECT 'listen_log', 'max_length_256', 'userAgent', count(*) FILTER (WHERE length(userAgent) > 256) FROM listen_log
UNION ALL SELECT 'benefit_breakdown', 'length_2', 'state_iso', count(*) FILTER (WHERE length(state_iso) <> 2) FROM benefit_breakdown)
