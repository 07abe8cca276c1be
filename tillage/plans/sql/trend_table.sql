WITH d AS (SELECT DISTINCT * FROM annual_sales),
n AS (
  SELECT country_code, regexp_replace(fiscal_year, '[\x{FEFF}\s]', '', 'g') AS fy, value FROM d
  WHERE lower(trim(state)) = 'total' AND lower(trim(vehicle_type)) = '{machine}'
),
p AS (
  SELECT country_code, TRY_CAST(substr(fy, 1, 4) AS INTEGER) AS t, sum(CAST(value AS BIGINT) * 1000) AS y
  FROM n WHERE TRY_CAST(substr(fy, 1, 4) AS INTEGER) IS NOT NULL GROUP BY country_code, fy
)
SELECT country_code, t AS year_start, y AS units,
  round(avg(y) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 0) AS ma3,
  round(avg(y) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0) AS ma5,
  y - lag(y) OVER w AS change,
  round(CASE WHEN lag(y) OVER w <> 0 THEN (y - lag(y) OVER w) * 100.0 / lag(y) OVER w END, 2) AS growth_pct
FROM p WHERE y IS NOT NULL
WINDOW w AS (PARTITION BY country_code ORDER BY t)
