WITH r AS (
  SELECT 'dealer_sales' AS table_name, 'units_sold' AS column_name, count(*) FILTER (WHERE units_sold IS NULL) AS null_count FROM dealer_sales
  UNION ALL SELECT 'dealer_sales', 'drive_type', count(*) FILTER (WHERE drive_type IS NULL) FROM dealer_sales
  UNION ALL SELECT 'trade_flows', 'qty', count(*) FILTER (WHERE qty IS NULL) FROM trade_flows
  UNION ALL SELECT 'trade_flows', 'fob_value_usd', count(*) FILTER (WHERE fob_value_usd IS NULL) FROM trade_flows
  UNION ALL SELECT 'trade_flows', 'net_wgt_kg', count(*) FILTER (WHERE net_wgt_kg IS NULL) FROM trade_flows
  UNION ALL SELECT 'annual_sales', 'value', count(*) FILTER (WHERE value IS NULL) FROM annual_sales
  UNION ALL SELECT 'annual_sales', 'year_start', count(*) FILTER (WHERE year_start IS NULL) FROM annual_sales
)
SELECT table_name, column_name, null_count, CASE WHEN null_count = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM r
