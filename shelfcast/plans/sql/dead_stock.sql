SELECT
    sku_id,
    category,
    stock_on_hand,
    (SELECT max(week_start) FROM weekly_demand WHERE weekly_demand.sku_id = risk.sku_id) AS last_sale_week,
    stock_on_hand * cost_price AS stock_value,
    slow_mover_flag
FROM score_inventory_risk AS risk
WHERE stock_on_hand > 0 AND sku_id NOT IN (SELECT sku_id FROM recent_weekly_demand)
