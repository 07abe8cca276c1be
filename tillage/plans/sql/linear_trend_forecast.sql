WITH d AS (SELECT DISTINCT * FROM annual_sales),
n AS (
  SELECT country_code, regexp_replace(fiscal_year, '[\x{FEFF}\s]', '', 'g') AS fy, value FROM d
  WHERE lower(trim(state)) = 'total' AND lower(trim(vehicle_type)) = '{machine}'
),
p AS (
  SELECT country_code, TRY_CAST(substr(fy, 1, 4) AS INTEGER) AS t, sum(CAST(value AS BIGINT) * 1000) AS y
  FROM n WHERE TRY_CAST(substr(fy, 1, 4) AS INTEGER) IS NOT NULL GROUP BY country_code, fy
),
f AS (
  SELECT country_code, regr_slope(y, t) AS slope, regr_intercept(y, t) AS intercept,
         CASE WHEN var_pop(y) > 0 THEN regr_r2(y, t) END AS r2, max(t) AS last_t
  FROM p WHERE y IS NOT NULL GROUP BY country_code HAVING count(DISTINCT t) >= 2
)
SELECT country_code, 'linear' AS model, CAST(h AS INTEGER) AS step, CAST(last_t + h AS INTEGER) AS year_start,
       intercept + slope * (last_t + h) AS forecast, slope, intercept, r2
FROM f, range(1, 6) s(h)
