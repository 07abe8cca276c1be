WITH c AS (
  SELECT report_id, dealer_id, country_code, year, month,
         CASE upper(regexp_replace(hp_category, '\s', '', 'g'))
           WHEN '<20HP' THEN '<20 HP' WHEN '21-30HP' THEN '21-30 HP' WHEN '31-40HP' THEN '31-40 HP'
           WHEN '41-50HP' THEN '41-50 HP' WHEN '>50HP' THEN '>50 HP' ELSE trim(hp_category) END AS hp_category,
         upper(trim(drive_type)) AS drive_type, brand, units_sold, reported_at
  FROM dealer_sales
),
m AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dealer_id, year, month, hp_category, drive_type, brand
                                               ORDER BY reported_at DESC, report_id DESC) AS rn FROM c) WHERE rn = 1
),
pm AS (SELECT country_code, make_date(year, month, 1) AS month_start, coalesce(sum(units_sold), 0) AS units FROM m GROUP BY ALL),
b AS (SELECT country_code, min(month_start) AS lo, max(month_start) AS hi FROM pm GROUP BY 1),
s AS (SELECT country_code, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month_start FROM b)
SELECT s.country_code, s.month_start, CAST(row_number() OVER (PARTITION BY s.country_code ORDER BY s.month_start) AS INTEGER) AS t,
       CAST(coalesce(pm.units, 0) AS BIGINT) AS units, pm.units IS NOT NULL AS observed
FROM s LEFT JOIN pm USING (country_code, month_start)
