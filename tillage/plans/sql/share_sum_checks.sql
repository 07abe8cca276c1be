WITH s AS (
  SELECT 'season_weights_sum' AS "check", country_code AS group_key, sum(avg_share_pct) AS observed, 0.5 AS tol
  FROM season_weights GROUP BY country_code
  UNION ALL
  SELECT 'brand_shares_sum', market_code, sum(market_share_2023_pct), 1.0 FROM (SELECT DISTINCT * FROM brand_shares) GROUP BY market_code
)
SELECT "check", group_key, observed, CASE WHEN abs(coalesce(observed, 0) - 100) < tol THEN 'PASS' ELSE 'FAIL' END AS status FROM s
