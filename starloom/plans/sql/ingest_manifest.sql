WITH files AS (
  SELECT 'catalog' AS dataset, source_file, count(*) AS records, CAST(0 AS BIGINT) AS plays,
         CAST(NULL AS TIMESTAMP) AS first_ts, CAST(NULL AS TIMESTAMP) AS last_ts FROM song_files GROUP BY ALL
  UNION ALL
  SELECT 'log', source_file, count(*), count(*) FILTER (WHERE page = 'NextSong'),
         make_timestamp(min(ts) * 1000), make_timestamp(max(ts) * 1000) FROM listen_log GROUP BY source_file)
SELECT *, count(*) OVER (PARTITION BY dataset) AS files_total FROM files
