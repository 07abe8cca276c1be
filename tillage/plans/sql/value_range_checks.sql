WITH r AS (
  SELECT 'dealer_units_positive' AS "check", count(*) FILTER (WHERE units_sold IS NOT NULL AND NOT units_sold > 0) AS violations FROM dealer_sales
  UNION ALL SELECT 'annual_value_positive', count(*) FILTER (WHERE value IS NOT NULL AND NOT value > 0) FROM annual_sales
  UNION ALL SELECT 'season_share_pct_range', count(*) FILTER (WHERE avg_share_pct IS NOT NULL AND NOT (avg_share_pct BETWEEN 0 AND 100)) FROM season_weights
  UNION ALL SELECT 'brand_share_pct_range', count(*) FILTER (WHERE market_share_2023_pct IS NOT NULL AND NOT (market_share_2023_pct BETWEEN 0 AND 100)) FROM brand_shares
)
SELECT "check", violations, CASE WHEN violations = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM r
