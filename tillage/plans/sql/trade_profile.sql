SELECT year, reporter_code, flow_code, count(*) AS records, round(sum(fob_value_usd) / 1e6, 1) AS fob_value_musd,
       sum(CAST(qty AS BIGINT)) AS qty_units
FROM trade_flows GROUP BY ALL
