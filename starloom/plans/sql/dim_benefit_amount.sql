WITH staged_brk AS (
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
SELECT city_code, year_month, state_iso, basic_benefits, variable_benefits, youngling_benefits, nutriz_benefits, pregnancy_benefits, poverty_benefits FROM staged_brk
