SELECT *, observed = 0 AS passed FROM (
SELECT 'city_payments' AS table_name, 'not_null' AS check_name, 'city_code' AS column_name, count(*) FILTER (WHERE city_code IS NULL) AS observed FROM city_payments
UNION ALL SELECT 'city_payments' AS table_name, 'not_null' AS check_name, 'year_month' AS column_name, count(*) FILTER (WHERE year_month IS NULL) AS observed FROM city_payments
UNION ALL SELECT 'city_payments' AS table_name, 'not_null' AS check_name, 'family_count' AS column_name, count(*) FILTER (WHERE family_count IS NULL) AS observed FROM city_payments
UNION ALL SELECT 'city_payments' AS table_name, 'not_null' AS check_name, 'city_expenses' AS column_name, count(*) FILTER (WHERE city_expenses IS NULL) AS observed FROM city_payments
UNION ALL SELECT 'benefit_breakdown' AS table_name, 'not_null' AS check_name, 'city_code' AS column_name, count(*) FILTER (WHERE city_code IS NULL) AS observed FROM benefit_breakdown
UNION ALL SELECT 'benefit_breakdown' AS table_name, 'not_null' AS check_name, 'state_iso' AS column_name, count(*) FILTER (WHERE state_iso IS NULL) AS observed FROM benefit_breakdown
UNION ALL SELECT 'benefit_breakdown' AS table_name, 'not_null' AS check_name, 'year_month' AS column_name, count(*) FILTER (WHERE year_month IS NULL) AS observed FROM benefit_breakdown
UNION ALL SELECT 'benefit_breakdown' AS table_name, 'not_null' AS check_name, 'basic_benefits' AS column_name, count(*) FILTER (WHERE basic_benefits IS NULL) AS observed FROM benefit_breakdown
UNION ALL SELECT 'benefit_breakdown' AS table_name, 'not_null' AS check_name, 'variable_benefits' AS column_name, count(*) FILTER (WHERE variable_benefits IS NULL) AS observed FROM benefit_breakdown
UNION ALL SELECT 'benefit_breakdown' AS table_name, 'not_null' AS check_name, 'youngling_benefits' AS column_name, count(*) FILTER (WHERE youngling_benefits IS NULL) AS observed FROM benefit_breakdown
UNION ALL SELECT 'benefit_breakdown' AS table_name, 'not_null' AS check_name, 'nutriz_benefits' AS column_name, count(*) FILTER (WHERE nutriz_benefits IS NULL) AS observed FROM benefit_breakdown
UNION ALL SELECT 'benefit_breakdown' AS table_name, 'not_null' AS check_name, 'pregnancy_benefits' AS column_name, count(*) FILTER (WHERE pregnancy_benefits IS NULL) AS observed FROM benefit_breakdown
UNION ALL SELECT 'benefit_breakdown' AS table_name, 'not_null' AS check_name, 'poverty_benefits' AS column_name, count(*) FILTER (WHERE poverty_benefits IS NULL) AS observed FROM benefit_breakdown
UNION ALL SELECT 'song_files' AS table_name, 'not_null' AS check_name, 'song_id' AS column_name, count(*) FILTER (WHERE song_id IS NULL) AS observed FROM song_files
UNION ALL SELECT 'song_files' AS table_name, 'not_null' AS check_name, 'title' AS column_name, count(*) FILTER (WHERE title IS NULL) AS observed FROM song_files
UNION ALL SELECT 'song_files' AS table_name, 'not_null' AS check_name, 'artist_id' AS column_name, count(*) FILTER (WHERE artist_id IS NULL) AS observed FROM song_files
UNION ALL SELECT 'song_files' AS table_name, 'not_null' AS check_name, 'artist_name' AS column_name, count(*) FILTER (WHERE artist_name IS NULL) AS observed FROM song_files
UNION ALL SELECT 'song_files' AS table_name, 'not_null' AS check_name, 'duration' AS column_name, count(*) FILTER (WHERE duration IS NULL) AS observed FROM song_files)
