-- Per date, the sessions open on it, the most open in one millisecond, and the first such millisecond.
WITH spans AS (
  SELECT sessionId, min(ts) AS a, max(ts) AS b FROM listen_log GROUP BY ALL
), daily AS (
  SELECT day, greatest(a, day * 86400000) AS a, least(b, day * 86400000 + 86399999) AS b
  FROM (SELECT *, unnest(range(a // 86400000, b // 86400000 + 1)) AS day FROM spans)
), levels AS (
  SELECT m.day, m.a AS moment, count(*) AS open
  FROM (SELECT DISTINCT day, a FROM daily) m JOIN daily d ON d.day = m.day AND d.a <= m.a AND d.b >= m.a
  GROUP BY ALL
), peaks AS (
  SELECT day, max(open) AS peak FROM levels GROUP BY ALL
)
SELECT DATE '1970-01-01' + CAST(day AS INTEGER) AS date, (SELECT count(*) FROM daily d WHERE d.day = p.day) AS sessions,
       peak AS peak_sessions, (SELECT epoch_ms(min(moment)) FROM levels l WHERE l.day = p.day AND l.open = p.peak) AS peak_at
FROM peaks p
