WITH c AS (
  SELECT country_code, trim(state) AS state, TRY_CAST(substr(regexp_replace(fiscal_year, '[\x{FEFF}\s]', '', 'g'), 1, 4) AS INTEGER) AS calendar_year,
         CAST(value AS BIGINT) * 1000 AS units_sold
  FROM (SELECT DISTINCT * FROM annual_sales) WHERE lower(trim(vehicle_type)) = '{machine}'
),
a AS (
  SELECT country_code, calendar_year, sum(units_sold) AS units_sold,
         'FY' || lpad(CAST(calendar_year % 100 AS VARCHAR), 2, '0') || '-' || lpad(CAST((calendar_year + 1) % 100 AS VARCHAR), 2, '0') AS fiscal_year_label
  FROM c WHERE lower(state) = 'total' GROUP BY country_code, calendar_year
),
w AS (SELECT country_code, ((month + 2) % 12) + 1 AS month_num, avg_share_pct FROM season_weights)
SELECT a.country_code, a.calendar_year, a.fiscal_year_label, w.month_num, strftime(make_date(2000, w.month_num, 1), '%B') AS month_name,
       CASE WHEN w.month_num BETWEEN 6 AND 9 THEN 'Kharif' WHEN w.month_num IN (10, 11, 12, 1, 2) THEN 'Rabi' ELSE 'Harvest/Slack' END AS season,
       CAST(trunc(a.units_sold * w.avg_share_pct / 100) AS BIGINT) AS estimated_units, w.avg_share_pct AS pct_share
FROM a JOIN w USING (country_code)
