WITH d AS (SELECT DISTINCT * FROM annual_sales),
n AS (
  SELECT country_code,
         regexp_replace(fiscal_year, '[\x{FEFF}\s]', '', 'g') AS fy,
         value, notes, source
  FROM d
  WHERE lower(trim(state)) = 'total' AND lower(trim(vehicle_type)) = '{machine}'
),
g AS (
  SELECT country_code, fy AS fiscal_year, TRY_CAST(substr(fy, 1, 4) AS INTEGER) AS year_start,
         sum(CAST(value AS BIGINT) * 1000) AS total_units_sold,
         bool_or(CASE WHEN notes IS NULL THEN NULL
                      ELSE contains(notes, 'Provisional') OR contains(notes, 'provisional') END) AS is_provisional,
         min(source) AS source
  FROM n
  GROUP BY ALL
)
SELECT country_code, fiscal_year, year_start, year_start + 1 AS year_end, year_start + 1 AS calendar_year,
       total_units_sold,
       round(CASE WHEN year_start IS NOT NULL AND lag(total_units_sold) OVER w <> 0
             THEN (total_units_sold - lag(total_units_sold) OVER w) * 100.0 / lag(total_units_sold) OVER w END, 2)
         AS yoy_growth_pct,
       CASE WHEN year_start IS NOT NULL
            THEN round(avg(total_units_sold) OVER (w ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING), 0) END AS rolling_avg_3yr,
       is_provisional, source
FROM g
WINDOW w AS (PARTITION BY country_code, year_start IS NULL ORDER BY year_start)
