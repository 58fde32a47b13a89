WITH staged_pay AS (
  WITH ok AS (
    SELECT DISTINCT city_code, year_month, family_count, city_expenses FROM city_payments
    WHERE city_code IS NOT NULL AND year_month IS NOT NULL AND family_count IS NOT NULL
      AND city_expenses IS NOT NULL AND year_month % 100 BETWEEN 1 AND 12)
  SELECT * FROM ok
  WHERE (city_code, year_month) IN (SELECT city_code, year_month FROM ok GROUP BY ALL HAVING count(*) = 1)
),
y AS (SELECT city_code, CAST(year_month // 100 AS INTEGER) AS year, CAST(count(*) AS INTEGER) AS months,
                  CAST(sum(city_expenses) AS BIGINT) AS total_expenses, CAST(sum(family_count) AS BIGINT) AS family_months
           FROM staged_pay GROUP BY ALL)
SELECT y.*, CASE WHEN y.family_months <> 0 THEN y.total_expenses / y.family_months END AS spend_per_family_month,
       CASE WHEN p.total_expenses <> 0 THEN y.total_expenses / p.total_expenses - 1 END AS expense_growth
FROM y LEFT JOIN y p ON p.city_code = y.city_code AND p.year = y.year - 1
