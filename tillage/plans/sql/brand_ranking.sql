WITH b AS (SELECT DISTINCT * FROM brand_shares),
names AS (SELECT DISTINCT iso2_code, country_name FROM country_codes WHERE iso2_code IS NOT NULL AND country_name IS NOT NULL)
SELECT market_code, brand, parent_company, country_of_origin, market_share_2023_pct, hp_range_focus, key_models, notes,
  CAST(rank() OVER (PARTITION BY market_code ORDER BY market_share_2023_pct DESC NULLS LAST) AS INTEGER) AS market_share_rank,
  round(market_share_2023_pct / sum(market_share_2023_pct) OVER (PARTITION BY market_code) * 100, 2) AS market_share_2023_pct_norm,
  TRY_CAST(nullif(regexp_extract(hp_range_focus, '([0-9]+) *- *([0-9]+)', 1), '') AS INTEGER) AS hp_min,
  TRY_CAST(nullif(regexp_extract(hp_range_focus, '([0-9]+) *- *([0-9]+)', 2), '') AS INTEGER) AS hp_max,
  CASE WHEN country_of_origin IS NULL THEN NULL
       ELSE EXISTS (SELECT 1 FROM names n WHERE n.iso2_code = b.market_code AND n.country_name = b.country_of_origin) END
    AS is_domestic_brand
FROM b
