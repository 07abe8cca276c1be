WITH f AS (SELECT DISTINCT year, reporter_code, flow_code, partner_code, fob_value_usd, qty FROM trade_flows),
e AS (
  SELECT f.year, c.iso2_code AS reporter_iso2, c.country_name AS reporter_name, f.fob_value_usd, f.qty,
         CASE WHEN f.qty > 0 THEN round(f.fob_value_usd / f.qty, 0) END AS usd_per_unit
  FROM f LEFT JOIN country_codes c ON f.reporter_code = c.m49_code
  WHERE f.flow_code = 'X' AND c.iso2_code IS NOT NULL AND c.iso2_code NOT IN ('WLD', 'EU')
),
g AS (
  SELECT 'annual' AS summary_type, year, reporter_name, reporter_iso2, sum(fob_value_usd) AS v, sum(CAST(qty AS BIGINT)) AS q, avg(usd_per_unit) AS u
  FROM e GROUP BY year, reporter_iso2, reporter_name
  UNION ALL
  SELECT 'cumulative', NULL, reporter_name, reporter_iso2, sum(fob_value_usd), sum(CAST(qty AS BIGINT)), avg(usd_per_unit)
  FROM e GROUP BY reporter_iso2, reporter_name
),
r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY summary_type, year ORDER BY v DESC NULLS LAST) AS INTEGER) AS export_rank,
         round(v * 100.0 / sum(v) OVER (PARTITION BY summary_type, year), 2) AS value_share_pct
  FROM g
)
SELECT summary_type, CAST(year AS INTEGER) AS year, reporter_name, reporter_iso2, v AS total_fob_value_usd,
       round(v / 1e9, 3) AS total_fob_value_bn_usd, q AS total_quantity_units, u AS avg_usd_per_unit, export_rank,
       value_share_pct,
       coalesce(max(CASE WHEN summary_type = 'cumulative' AND export_rank <= 10 THEN true END)
                OVER (PARTITION BY reporter_iso2, reporter_name), false) AS is_top10
FROM r
