SELECT
    row_number() OVER (ORDER BY round(priority_value, 6) DESC, sku_id) AS priority_rank,
    sku_id, sku_name, forecast_8w_units, stock_on_hand, stockout_gap_units, sales_at_risk, capital_locked, action
FROM score_inventory_risk
QUALIFY priority_rank <= 10
