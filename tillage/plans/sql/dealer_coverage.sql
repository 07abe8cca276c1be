WITH monthly AS ({monthly_sales_clean}),
r AS (
  SELECT country_code, lower(trim(state)) AS state, TRY_CAST(substr(regexp_replace(fiscal_year, '[\x{FEFF}\s]', '', 'g'), 1, 4) AS INTEGER) AS year_start,
         sum(CAST(value AS BIGINT) * 1000) AS registered_units
  FROM (SELECT DISTINCT * FROM annual_sales) WHERE lower(trim(vehicle_type)) = '{machine}' GROUP BY ALL HAVING year_start IS NOT NULL
),
m AS (SELECT country_code, lower(trim(state)) AS state, CASE WHEN month >= 4 THEN year ELSE year - 1 END AS year_start, month, units_sold FROM monthly),
d AS (
  SELECT country_code, state, year_start, sum(units_sold) AS dealer_units, count(DISTINCT month) AS months FROM m WHERE state IS DISTINCT FROM 'total' GROUP BY ALL
  UNION ALL
  SELECT country_code, 'total', year_start, sum(units_sold), count(DISTINCT month) FROM m GROUP BY ALL
)
SELECT coalesce(r.country_code, d.country_code) AS country_code, coalesce(r.state, d.state) AS state,
       coalesce(r.year_start, d.year_start) AS year_start, CAST(registered_units AS BIGINT) AS registered_units,
       CAST(dealer_units AS BIGINT) AS dealer_units, coalesce(months, 0) AS months_reported,
       CASE WHEN registered_units > 0 THEN dealer_units / registered_units * 100 END AS coverage_pct
FROM r FULL JOIN d ON r.country_code = d.country_code AND r.year_start = d.year_start AND r.state IS NOT DISTINCT FROM d.state
