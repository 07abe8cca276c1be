WITH c AS (
  SELECT report_id, dealer_id, country_code, trim(state) AS state, year, month,
         CASE upper(regexp_replace(hp_category, '\s', '', 'g'))
           WHEN '<20HP' THEN '<20 HP' WHEN '21-30HP' THEN '21-30 HP' WHEN '31-40HP' THEN '31-40 HP'
           WHEN '41-50HP' THEN '41-50 HP' WHEN '>50HP' THEN '>50 HP' ELSE trim(hp_category) END AS hp_category,
         upper(trim(drive_type)) AS drive_type, brand, units_sold, reported_at
  FROM dealer_sales
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY dealer_id, year, month, hp_category, drive_type, brand
                               ORDER BY reported_at DESC, report_id DESC) AS rn
  FROM c
)
SELECT dealer_id, country_code, state, year, month, make_date(year, month, 1) AS date, hp_category, drive_type,
       brand, units_sold
FROM r WHERE rn = 1
