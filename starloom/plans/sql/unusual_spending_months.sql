WITH staged AS (
WITH staged_pay AS (
  WITH ok AS (
    SELECT DISTINCT city_code, year_month, family_count, city_expenses FROM city_payments
    WHERE city_code IS NOT NULL AND year_month IS NOT NULL AND family_count IS NOT NULL
      AND city_expenses IS NOT NULL AND year_month % 100 BETWEEN 1 AND 12)
  SELECT * FROM ok
  WHERE (city_code, year_month) IN (SELECT city_code, year_month FROM ok GROUP BY ALL HAVING count(*) = 1)
)
SELECT * FROM staged_pay
), months AS (
  SELECT *, year_month // 100 * 12 + year_month % 100 AS month FROM staged
), usual AS (
  SELECT m.city_code, m.year_month, m.family_count, m.city_expenses,
         sum(b.city_expenses) AS money, sum(b.family_count) AS families
  FROM months m LEFT JOIN months b ON b.city_code = m.city_code AND b.month BETWEEN m.month - 12 AND m.month - 1
  GROUP BY ALL
), compared AS (
  SELECT city_code, year_month, family_count, city_expenses,
         CASE WHEN family_count <> 0 THEN city_expenses / family_count END AS spend,
         CASE WHEN families <> 0 THEN money / families END AS usual_spend
  FROM usual
)
SELECT city_code, year_month, spend, usual_spend, CASE WHEN usual_spend <> 0 THEN spend / usual_spend - 1 END AS deviation
FROM compared
WHERE (usual_spend <> 0 AND abs(spend / usual_spend - 1) > 0.15) OR (family_count = 0 AND city_expenses <> 0)
