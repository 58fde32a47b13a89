SELECT artist_id, count(*) AS records,
       count(DISTINCT {'n': artist_name, 'l': artist_location, 'a': artist_latitude, 'o': artist_longitude}) AS variants,
       count(DISTINCT {'l': artist_location}) AS locations,
       count(DISTINCT {'a': artist_latitude, 'o': artist_longitude}) AS coordinates
FROM song_files GROUP BY artist_id HAVING variants > 1
