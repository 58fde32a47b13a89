WITH ok AS (
  SELECT DISTINCT city_code, year_month, family_count, city_expenses FROM city_payments
  WHERE city_code IS NOT NULL AND year_month IS NOT NULL AND family_count IS NOT NULL
    AND city_expenses IS NOT NULL AND year_month % 100 BETWEEN 1 AND 12
), staged AS (
  SELECT city_code, year_month, city_expenses, year_month // 100 * 12 + year_month % 100 - 1 - 2019 * 12 AS month FROM ok
  WHERE (city_code, year_month) IN (SELECT city_code, year_month FROM ok GROUP BY ALL HAVING count(*) = 1)
), early AS (
  -- what is known when the forecast is made; age 0 is the city's latest month
  SELECT *, max(month) OVER (PARTITION BY city_code) - month AS age FROM staged WHERE month < 0
), levels AS (
  SELECT city_code, greatest(avg(city_expenses), 0) AS level FROM early WHERE age < 12 GROUP BY city_code
), trends AS (
  SELECT city_code, regr_slope(ln(city_expenses), month) AS slope, regr_intercept(ln(city_expenses), month) AS start
  FROM early WHERE age < 48 AND city_expenses > 0 GROUP BY city_code HAVING count(*) >= 12
), expected AS (
  SELECT l.city_code, m.month, CASE WHEN t.city_code IS NULL THEN level
    ELSE greatest(least(exp(start + slope * m.month), 2 * level), level / 2) END AS forecast
  FROM levels l CROSS JOIN range(12) m(month) LEFT JOIN trends t ON t.city_code = l.city_code
)
SELECT e.city_code, CAST(201901 + e.month AS INTEGER) AS year_month, e.forecast, s.city_expenses
FROM expected e LEFT JOIN staged s ON s.city_code = e.city_code AND s.month = e.month
