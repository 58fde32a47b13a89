WITH staged_pay AS (
  WITH ok AS (
    SELECT DISTINCT city_code, year_month, family_count, city_expenses FROM city_payments
    WHERE city_code IS NOT NULL AND year_month IS NOT NULL AND family_count IS NOT NULL
      AND city_expenses IS NOT NULL AND year_month % 100 BETWEEN 1 AND 12)
  SELECT * FROM ok
  WHERE (city_code, year_month) IN (SELECT city_code, year_month FROM ok GROUP BY ALL HAVING count(*) = 1)
)
SELECT * FROM staged_pay
