SELECT source_file, num_songs, artist_id, artist_latitude, artist_longitude, artist_location, artist_name,
       song_id, title, duration, year
FROM song_files QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY line_no) = 1
