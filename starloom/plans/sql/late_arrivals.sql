WITH d AS (SELECT source_file, CAST(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS file_date,
                  CAST(make_timestamp(ts * 1000) AS DATE) AS event_date FROM listen_log)
SELECT source_file, file_date, count(*) AS rows, count(*) FILTER (WHERE event_date < file_date) AS late_rows,
       count(*) FILTER (WHERE event_date > file_date) AS early_rows,
       CAST(greatest(file_date - min(event_date), 0) AS INTEGER) AS max_days_late
FROM d GROUP BY source_file, file_date
