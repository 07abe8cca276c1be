WITH f AS (SELECT DISTINCT year, reporter_code, flow_code, partner_code, fob_value_usd, qty FROM trade_flows),
countries AS (SELECT m49_code FROM country_codes WHERE iso2_code NOT IN ('WLD', 'EU')),
b AS (SELECT * FROM f WHERE reporter_code IN (FROM countries) AND partner_code IN (FROM countries)),
x AS (SELECT year, reporter_code AS exporter_m49, partner_code AS importer_m49, sum(fob_value_usd) AS v FROM b WHERE flow_code = 'X' GROUP BY ALL),
m AS (SELECT year, partner_code AS exporter_m49, reporter_code AS importer_m49, sum(fob_value_usd) AS v FROM b WHERE flow_code = 'M' GROUP BY ALL)
SELECT year, exporter_m49, importer_m49, x.v AS export_declared_usd, m.v AS import_declared_usd, m.v - x.v AS gap_usd,
       (m.v - x.v) / nullif(x.v, 0) * 100 AS gap_pct,
       CASE WHEN x.v IS NULL AND m.v IS NULL THEN 'no_value' WHEN m.v IS NULL THEN 'export_only'
            WHEN x.v IS NULL THEN 'import_only' ELSE 'both' END AS status
FROM x FULL JOIN m USING (year, exporter_m49, importer_m49)
