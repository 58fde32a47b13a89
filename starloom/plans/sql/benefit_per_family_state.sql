WITH staged_pay AS (
  WITH ok AS (
    SELECT DISTINCT city_code, year_month, family_count, city_expenses FROM city_payments
    WHERE city_code IS NOT NULL AND year_month IS NOT NULL AND family_count IS NOT NULL
      AND city_expenses IS NOT NULL AND year_month % 100 BETWEEN 1 AND 12)
  SELECT * FROM ok
  WHERE (city_code, year_month) IN (SELECT city_code, year_month FROM ok GROUP BY ALL HAVING count(*) = 1)
),
staged_brk AS (
  WITH norm AS (
    SELECT city_code, year_month, upper(regexp_replace(state_iso, '^\s+|\s+$', '', 'g')) AS state_iso, basic_benefits, variable_benefits, youngling_benefits, nutriz_benefits, pregnancy_benefits, poverty_benefits
    FROM benefit_breakdown),
  ok AS (
    SELECT DISTINCT * FROM norm
    WHERE city_code IS NOT NULL AND year_month IS NOT NULL AND regexp_full_match(state_iso, '[A-Z]{2}')
      AND basic_benefits IS NOT NULL AND variable_benefits IS NOT NULL AND youngling_benefits IS NOT NULL
      AND nutriz_benefits IS NOT NULL AND pregnancy_benefits IS NOT NULL AND poverty_benefits IS NOT NULL)
  SELECT * FROM ok
  WHERE (city_code, year_month) IN (SELECT city_code, year_month FROM ok GROUP BY ALL HAVING count(*) = 1)
)
SELECT b.state_iso, CAST(b.year_month // 100 AS INTEGER) AS year, count(DISTINCT b.city_code) AS cities,
       CAST(sum(b.basic_benefits + b.variable_benefits + b.youngling_benefits + b.nutriz_benefits
                + b.pregnancy_benefits + b.poverty_benefits) AS BIGINT) AS benefits,
       CAST(sum(p.family_count) AS BIGINT) AS family_months,
       CASE WHEN sum(p.family_count) <> 0 THEN sum(b.basic_benefits + b.variable_benefits + b.youngling_benefits
            + b.nutriz_benefits + b.pregnancy_benefits + b.poverty_benefits) / sum(p.family_count) END AS benefits_per_family_month
FROM staged_brk b JOIN staged_pay p USING (city_code, year_month)
GROUP BY 1, 2
