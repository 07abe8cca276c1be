WITH f AS (SELECT DISTINCT year, reporter_code, flow_code, partner_code, fob_value_usd, qty FROM trade_flows),
countries AS (SELECT m49_code FROM country_codes WHERE iso2_code NOT IN ('WLD', 'EU')),
p AS (
  SELECT reporter_code AS r, year AS y, partner_code AS p, sum(fob_value_usd) AS v FROM f
  WHERE flow_code = 'X' AND reporter_code IN (FROM countries) AND partner_code IN (FROM countries) AND reporter_code <> partner_code
  GROUP BY ALL
),
y AS (SELECT r, y, lag(y) OVER (PARTITION BY r ORDER BY y) AS before FROM (SELECT DISTINCT r, y FROM p))
SELECT y.r AS reporter_m49, country_name AS reporter_name, y.y AS year,
       (SELECT count(*) FROM p WHERE p.r = y.r AND p.y = y.y) AS partner_count,
       (SELECT count(*) FROM p WHERE p.r = y.r AND p.y = y.y AND NOT EXISTS (FROM p q WHERE q.r = p.r AND q.p = p.p AND q.y < p.y)) AS new_partners,
       (SELECT count(*) FROM p WHERE p.r = y.r AND p.y = y.before AND NOT EXISTS (FROM p q WHERE q.r = p.r AND q.p = p.p AND q.y = y.y)) AS lost_partners,
       (SELECT count(DISTINCT p.p) FROM p WHERE p.r = y.r AND p.y <= y.y) AS ever_partners,
       (SELECT round(max(v) / nullif(sum(v), 0) * 100, 2) FROM p WHERE p.r = y.r AND p.y = y.y) AS top_partner_share_pct
FROM y JOIN country_codes ON m49_code = y.r
