WITH log AS (
  SELECT CAST(userId AS INTEGER) AS user_id, *, make_timestamp(ts * 1000) AS moment FROM listen_log WHERE userId <> ''
), users AS (
  SELECT user_id, min(registration) AS signed_up, min(ts) FILTER (page = 'Cancellation Confirmation') AS cancelled_at
  FROM log GROUP BY user_id
), counted AS (
  SELECT l.*, u.cancelled_at FROM log l JOIN users u USING (user_id)
  WHERE (u.signed_up IS NULL OR ts >= u.signed_up) AND (u.cancelled_at IS NULL OR ts <= u.cancelled_at)
), spans AS (
  SELECT user_id, date_trunc('month', min(moment)) AS first_month,
         date_trunc('month', coalesce(make_timestamp(any_value(cancelled_at) * 1000), (SELECT make_timestamp(max(ts) * 1000) FROM listen_log))) AS last_month
  FROM counted GROUP BY user_id
), months AS (
  SELECT user_id, unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS month FROM spans
), paid AS (
  SELECT m.user_id, m.month,
    CASE WHEN EXISTS (SELECT 1 FROM counted c WHERE c.user_id = m.user_id AND date_trunc('month', c.moment) = m.month)
         THEN EXISTS (SELECT 1 FROM counted c WHERE c.user_id = m.user_id AND date_trunc('month', c.moment) = m.month AND level = 'paid')
         ELSE EXISTS (SELECT 1 FROM counted c WHERE c.user_id = m.user_id AND level = 'paid' AND c.ts =
                      (SELECT max(ts) FROM counted d WHERE d.user_id = m.user_id AND d.moment < m.month)) END AS paid
  FROM months m
), plays AS (
  SELECT user_id, count(*) AS plays FROM
  (SELECT DISTINCT user_id, sessionId, itemInSession, ts FROM counted WHERE page = 'NextSong') GROUP BY user_id
)
SELECT u.user_id, make_timestamp(CAST(signed_up AS BIGINT) * 1000) AS signed_up, make_timestamp(cancelled_at * 1000) AS cancelled_at,
       CAST(coalesce((SELECT count(*) FROM paid p WHERE p.user_id = u.user_id AND p.paid), 0) AS INTEGER) AS paid_months,
       coalesce(plays, 0) AS plays
FROM users u LEFT JOIN plays USING (user_id)
