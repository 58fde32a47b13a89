-- Unbroken runs of calendar months without a payment after a city's paid month.
WITH known AS (
  SELECT *, year_month // 100 * 12 + year_month % 100 - 1 AS m FROM city_payments WHERE year_month % 100 BETWEEN 1 AND 12
), paid AS (
  SELECT DISTINCT city_code, m FROM known WHERE family_count > 0 OR city_expenses > 0
), unpaid AS (
  SELECT c.city_code, r.m FROM (SELECT city_code, min(m) AS since FROM paid GROUP BY ALL) c
  JOIN (SELECT unnest(range((SELECT min(m) FROM known), (SELECT max(m) + 1 FROM known))) AS m) r ON r.m > c.since
  ANTI JOIN paid p ON p.city_code = c.city_code AND p.m = r.m
), runs AS (
  SELECT city_code, min(m) AS a, max(m) AS b
  FROM (SELECT *, m - row_number() OVER (PARTITION BY city_code ORDER BY m) AS run FROM unpaid) GROUP BY city_code, run
)
SELECT city_code, CAST(a // 12 * 100 + a % 12 + 1 AS INTEGER) AS first_month, CAST(b // 12 * 100 + b % 12 + 1 AS INTEGER) AS last_month,
       CAST(b - a + 1 AS INTEGER) AS months, EXISTS (SELECT 1 FROM paid p WHERE p.city_code = r.city_code AND p.m > r.b) AS resumed
FROM runs r
