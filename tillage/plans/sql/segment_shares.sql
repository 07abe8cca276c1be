WITH c AS (
  SELECT report_id, dealer_id, country_code, year, month,
         CASE upper(regexp_replace(hp_category, '\s', '', 'g'))
           WHEN '<20HP' THEN '<20 HP' WHEN '21-30HP' THEN '21-30 HP' WHEN '31-40HP' THEN '31-40 HP'
           WHEN '41-50HP' THEN '41-50 HP' WHEN '>50HP' THEN '>50 HP' ELSE trim(hp_category) END AS hp_category,
         upper(trim(drive_type)) AS drive_type, brand, units_sold, reported_at
  FROM dealer_sales
),
m AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY dealer_id, year, month, hp_category, drive_type, brand
                                 ORDER BY reported_at DESC, report_id DESC) AS rn FROM c) WHERE rn = 1
),
y AS (
  SELECT country_code, year,
    CAST(coalesce(sum(CASE WHEN hp_category IN ('<20 HP', '21-30 HP') THEN coalesce(units_sold, 0) END), 0) AS BIGINT) AS under_30hp_units,
    CAST(coalesce(sum(CASE WHEN hp_category IN ('31-40 HP', '41-50 HP') THEN coalesce(units_sold, 0) END), 0) AS BIGINT) AS hp31_to_50_units,
    CAST(coalesce(sum(CASE WHEN hp_category = '>50 HP' THEN coalesce(units_sold, 0) END), 0) AS BIGINT) AS over_50hp_units,
    CAST(coalesce(sum(CASE WHEN drive_type = '4WD' THEN coalesce(units_sold, 0) END), 0) AS BIGINT) AS hp_4wd_units
  FROM m GROUP BY ALL
),
t AS (SELECT *, under_30hp_units + hp31_to_50_units + over_50hp_units AS total_units FROM y)
SELECT country_code, year, under_30hp_units, hp31_to_50_units, over_50hp_units, hp_4wd_units, total_units,
  round(CASE WHEN total_units <> 0 THEN under_30hp_units * 100.0 / total_units END, 1) AS under_30hp_share_pct,
  round(CASE WHEN total_units <> 0 THEN hp31_to_50_units * 100.0 / total_units END, 1) AS hp31_to_50_share_pct,
  round(CASE WHEN total_units <> 0 THEN over_50hp_units * 100.0 / total_units END, 1) AS over_50hp_share_pct,
  round(CASE WHEN lag(total_units) OVER w <> 0
        THEN (total_units - lag(total_units) OVER w) * 100.0 / lag(total_units) OVER w END, 2) AS yoy_growth_pct,
  CASE WHEN under_30hp_units >= hp31_to_50_units AND under_30hp_units >= over_50hp_units THEN '<=30HP'
       WHEN hp31_to_50_units >= over_50hp_units THEN '31-50HP' ELSE '>50HP' END AS dominant_segment
FROM t WINDOW w AS (PARTITION BY country_code ORDER BY year)
