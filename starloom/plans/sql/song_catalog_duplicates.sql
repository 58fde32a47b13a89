SELECT song_id, count(*) AS records, count(DISTINCT source_file) AS files, count(DISTINCT title) AS titles,
       count(DISTINCT year) AS years,
       count(DISTINCT lower(regexp_replace(title, '^\s+|\s+$', '', 'g'))) <= 1 AS case_space_only,
       min(duration) = max(duration) AS same_duration
FROM song_files GROUP BY song_id HAVING count(*) > 1
