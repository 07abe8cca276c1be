WITH d AS (SELECT DISTINCT * FROM annual_sales),
n AS (
  SELECT country_code, regexp_replace(fiscal_year, '[\x{FEFF}\s]', '', 'g') AS fy, value FROM d
  WHERE lower(trim(state)) = 'total' AND lower(trim(vehicle_type)) = '{machine}'
),
enr AS (
  SELECT country_code, TRY_CAST(substr(fy, 1, 4) AS INTEGER) + 1 AS year, sum(CAST(value AS BIGINT) * 1000) AS units
  FROM n GROUP BY country_code, fy
),
prod AS (
  SELECT p.country_code, p.year, sum(CAST(p.domestic_sales_estimate AS BIGINT)) AS units
  FROM (SELECT DISTINCT * FROM production WHERE domestic_sales_estimate IS NOT NULL) p
  WHERE NOT EXISTS (SELECT 1 FROM enr e WHERE e.country_code = p.country_code AND e.year = p.year)
  GROUP BY ALL
),
names AS (SELECT iso2_code, min(country_name) AS country_name FROM country_codes WHERE iso2_code IS NOT NULL GROUP BY 1),
u AS (
  SELECT year, country_code, 'annual_total' AS data_type, units FROM enr
  UNION ALL SELECT year, country_code, 'production_domestic', units FROM prod
),
detail AS (
  SELECT u.year, names.country_name AS country, u.country_code, min(u.data_type) AS data_type, sum(u.units) AS units_sold
  FROM u LEFT JOIN names ON u.country_code = names.iso2_code
  WHERE u.units > 0 GROUP BY u.year, u.country_code, names.country_name
),
world AS (SELECT year, 'World' AS country, 'WLD' AS country_code, 'aggregate' AS data_type, sum(units_sold) AS units_sold FROM detail GROUP BY year),
top AS (SELECT country_code FROM detail GROUP BY country_code ORDER BY sum(units_sold) DESC, country_code LIMIT 5),
allr AS (SELECT * FROM detail UNION ALL SELECT * FROM world)
SELECT a.year, a.country, a.country_code, a.data_type, CAST(a.units_sold AS BIGINT) AS units_sold,
  CAST(w.units_sold AS BIGINT) AS global_units,
  round(a.units_sold * 100.0 / w.units_sold, 2) AS country_share_pct,
  round(CASE WHEN lag(a.units_sold) OVER s <> 0 THEN (a.units_sold - lag(a.units_sold) OVER s) * 100.0 / lag(a.units_sold) OVER s END, 2) AS yoy_growth_pct,
  round(CASE WHEN lag(a.units_sold, 5) OVER s > 0 THEN (pow(a.units_sold / lag(a.units_sold, 5) OVER s, 0.2) - 1) * 100 END, 2) AS cagr_5yr_pct,
  a.country_code = 'WLD' OR a.country_code IN (SELECT country_code FROM top) AS is_top5
FROM allr a JOIN world w ON a.year IS NOT DISTINCT FROM w.year
WINDOW s AS (PARTITION BY a.country_code ORDER BY a.year NULLS LAST)
