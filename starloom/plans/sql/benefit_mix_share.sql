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
),
s AS (SELECT state_iso, CAST(year_month // 100 AS INTEGER) AS year, sum(basic_benefits) AS b, sum(variable_benefits) AS v,
                  sum(youngling_benefits) AS y, sum(nutriz_benefits) AS n, sum(pregnancy_benefits) AS p,
                  sum(poverty_benefits) AS o FROM staged_brk GROUP BY ALL)
SELECT state_iso, year, CAST(b + v + y + n + p + o AS BIGINT) AS all_benefits,
       CASE WHEN b + v + y + n + p + o <> 0 THEN b / (b + v + y + n + p + o) END AS basic_share,
       CASE WHEN b + v + y + n + p + o <> 0 THEN v / (b + v + y + n + p + o) END AS variable_share,
       CASE WHEN b + v + y + n + p + o <> 0 THEN y / (b + v + y + n + p + o) END AS youngling_share,
       CASE WHEN b + v + y + n + p + o <> 0 THEN n / (b + v + y + n + p + o) END AS nutriz_share,
       CASE WHEN b + v + y + n + p + o <> 0 THEN p / (b + v + y + n + p + o) END AS pregnancy_share,
       CASE WHEN b + v + y + n + p + o <> 0 THEN o / (b + v + y + n + p + o) END AS poverty_share
FROM s
