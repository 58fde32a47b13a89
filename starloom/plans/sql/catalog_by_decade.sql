WITH songs AS (
  SELECT song_id, title, artist_id, year, duration FROM song_files
  QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY source_file, line_no) = 1
)
SELECT CASE WHEN year = 0 THEN NULL ELSE CAST(year // 10 * 10 AS INTEGER) END AS decade,
       count(*) AS songs, count(DISTINCT artist_id) AS artists, avg(duration) AS mean_duration
FROM songs GROUP BY 1
