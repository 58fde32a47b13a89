WITH artists AS (
  SELECT artist_id, artist_name AS name, artist_location AS location,
         artist_latitude AS latitude, artist_longitude AS longitude FROM song_files
  QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY song_id, source_file, line_no) = 1
)
SELECT * FROM artists
