WITH d AS (SELECT DISTINCT * FROM annual_sales),
n AS (
  SELECT country_code, regexp_replace(fiscal_year, '[\x{FEFF}\s]', '', 'g') AS fy, value FROM d
  WHERE lower(trim(state)) = 'total' AND lower(trim(vehicle_type)) = '{machine}'
),
e AS (
  SELECT country_code, fy AS fiscal_year, TRY_CAST(substr(fy, 1, 4) AS INTEGER) AS year_start,
         TRY_CAST(substr(fy, 1, 4) AS INTEGER) + 1 AS year_end, sum(CAST(value AS BIGINT) * 1000) AS total_units_sold
  FROM n GROUP BY country_code, fy
),
p AS (SELECT country_code, month, ((month + 2) % 12) + 1 AS cm, avg_share_pct FROM season_weights)
SELECT e.country_code, e.fiscal_year, e.year_start, p.month AS fiscal_month, p.cm AS calendar_month,
       CASE WHEN p.month <= 9 THEN e.year_start ELSE e.year_end END AS calendar_year,
       strftime(make_date(2000, p.cm, 1), '%b') || ' ' || CAST(CASE WHEN p.month <= 9 THEN e.year_start ELSE e.year_end END AS VARCHAR) AS month_label,
       CASE WHEN p.cm IN (6, 7, 8) THEN 'HIGH' WHEN p.cm IN (12, 1, 2) THEN 'LOW' ELSE 'MEDIUM' END AS season_group,
       e.total_units_sold, p.avg_share_pct,
       CAST(round(e.total_units_sold * p.avg_share_pct / 100, 0) AS BIGINT) AS estimated_monthly_units
FROM e JOIN p USING (country_code)
