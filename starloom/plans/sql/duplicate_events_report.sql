WITH conflicting AS (
  SELECT sessionId, itemInSession FROM listen_log GROUP BY ALL
  HAVING count(DISTINCT {'a': artist, 'b': auth, 'c': firstName, 'd': gender, 'e': lastName, 'f': length, 'g': level,
                         'h': location, 'i': method, 'j': page, 'k': registration, 'l': song, 'm': status, 'n': ts,
                         'o': userAgent, 'p': userId}) > 1),
per_file AS (SELECT source_file, count(*) AS rows FROM listen_log GROUP BY ALL),
dist AS (SELECT source_file, count(*) AS d FROM (SELECT DISTINCT * FROM listen_log) GROUP BY ALL),
conf AS (SELECT source_file, count(*) AS conflicting_keys
         FROM (SELECT DISTINCT source_file, sessionId, itemInSession FROM listen_log) x
         WHERE (sessionId, itemInSession) IN (SELECT (sessionId, itemInSession) FROM conflicting) GROUP BY ALL)
SELECT source_file, rows, rows - d AS repeated_rows, coalesce(conflicting_keys, 0) AS conflicting_keys
FROM per_file JOIN dist USING (source_file) LEFT JOIN conf USING (source_file)
