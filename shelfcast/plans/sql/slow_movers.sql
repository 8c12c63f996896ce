SELECT flags.*, coalesce(sum(units_sold), 0) AS recent_units, coalesce(sum(revenue), 0) AS recent_revenue
FROM anomaly_flags AS flags
LEFT JOIN recent_weekly_demand AS recent ON flags.sku_id = recent.sku_id
WHERE flag = 'SLOW_MOVER'
GROUP BY ALL
