WITH monthly AS ({monthly_sales_clean}),
b AS (SELECT country_code, year, trim(brand) AS brand, coalesce(sum(units_sold), 0) AS units FROM monthly GROUP BY ALL),
t AS (SELECT country_code, year, sum(units) AS total FROM b GROUP BY ALL),
s AS (SELECT b.*, CASE WHEN total > 0 THEN round(units / total * 100, 2) END AS share_pct FROM b JOIN t USING (country_code, year))
SELECT s.country_code, s.year, s.brand, CAST(s.units AS BIGINT) AS units, s.share_pct,
       1 + (SELECT count(*) FROM s o WHERE o.country_code = s.country_code AND o.year = s.year AND o.units > s.units) AS share_rank,
       CASE WHEN t.total > 0 THEN round(s.share_pct - coalesce(p.share_pct, 0), 2) END AS share_change_pp,
       CASE WHEN s.year = 2023 THEN (SELECT max(market_share_2023_pct) FROM brand_shares h
         WHERE h.market_code = s.country_code AND trim(h.brand) IS NOT DISTINCT FROM s.brand) END AS published_share_pct
FROM s LEFT JOIN t ON t.country_code = s.country_code AND t.year = s.year - 1
LEFT JOIN s p ON p.country_code = s.country_code AND p.year = s.year - 1 AND p.brand IS NOT DISTINCT FROM s.brand
