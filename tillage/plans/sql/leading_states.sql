WITH monthly AS ({monthly_sales_clean}),
a AS (
  SELECT country_code, lower(trim(state)) AS state, TRY_CAST(substr(regexp_replace(fiscal_year, '[\x{FEFF}\s]', '', 'g'), 1, 4) AS INTEGER) AS calendar_year,
         sum(CAST(value AS BIGINT) * 1000) AS units
  FROM (SELECT DISTINCT * FROM annual_sales) WHERE lower(trim(vehicle_type)) = '{machine}' AND lower(trim(state)) IS DISTINCT FROM 'total' GROUP BY ALL
),
t AS (SELECT country_code, calendar_year, sum(units) AS total FROM a GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY country_code, calendar_year ORDER BY units DESC, state) AS state_rank FROM a
  WHERE calendar_year IS NOT NULL AND state <> 'others' AND units IS NOT NULL
),
h AS (
  SELECT country_code, lower(trim(state)) AS state, CASE WHEN month >= 4 THEN year ELSE year - 1 END AS calendar_year, hp_category, sum(units_sold) AS sold
  FROM monthly WHERE hp_category IS NOT NULL GROUP BY ALL
),
d AS (SELECT *, row_number() OVER (PARTITION BY country_code, state, calendar_year ORDER BY sold DESC, hp_category) AS n FROM h WHERE sold > 0)
SELECT r.country_code, r.calendar_year, r.state_rank, r.state, CAST(r.units AS BIGINT) AS units,
       round(r.units / nullif(t.total, 0) * 100, 1) AS share_pct, d.hp_category AS dominant_hp
FROM r JOIN t ON t.country_code IS NOT DISTINCT FROM r.country_code AND t.calendar_year = r.calendar_year
LEFT JOIN d ON d.country_code = r.country_code AND d.state = r.state AND d.calendar_year = r.calendar_year AND n = 1
WHERE state_rank <= 5
