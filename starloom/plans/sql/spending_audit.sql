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
),
actual AS (SELECT city_code, year_month // 100 AS year, count(*) AS months, sum(city_expenses) AS actual_budget,
                       avg(family_count) AS actual_families FROM staged_pay GROUP BY ALL),
pledge AS (SELECT DISTINCT * FROM city_pledges),
state AS (SELECT city_code, arg_max(state_iso, year_month) AS state_iso FROM staged_brk GROUP BY ALL),
keys AS (SELECT city_code, year FROM actual UNION SELECT city_code, year FROM pledge)
SELECT k.city_code, CAST(k.year AS INTEGER) AS year, s.state_iso, CAST(coalesce(a.months, 0) AS INTEGER) AS months,
       CAST(a.actual_budget AS BIGINT) AS actual_budget, a.actual_families, p.pledged_families, p.pledged_budget,
       CAST(a.actual_budget - p.pledged_budget AS BIGINT) AS budget_gap, a.actual_families - p.pledged_families AS families_gap,
       a.actual_families >= p.pledged_families AS families_met, a.actual_budget <= p.pledged_budget AS within_budget
FROM keys k LEFT JOIN actual a USING (city_code, year) LEFT JOIN pledge p USING (city_code, year)
LEFT JOIN state s USING (city_code)
