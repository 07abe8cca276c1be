SELECT country_code, month, ((month + 2) % 12) + 1 AS calendar_month, month_name, avg_share_pct,
       round(sum(coalesce(avg_share_pct, 0)) OVER (PARTITION BY country_code ORDER BY month
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS cumulative_share_pct,
       season_label,
       CASE WHEN ((month + 2) % 12) + 1 IN (6, 7, 8) THEN 'HIGH'
            WHEN ((month + 2) % 12) + 1 IN (12, 1, 2) THEN 'LOW' ELSE 'MEDIUM' END AS season_group,
       notes
FROM season_weights
