SELECT
    view_name,
    row_number() OVER (PARTITION BY view_name ORDER BY round(priority_value, 6) DESC, sku_id) AS list_rank,
    sku_id, sku_name, category, forecast_8w_units, stock_on_hand, sales_at_risk, capital_locked, action
FROM score_inventory_risk
JOIN view_members USING (sku_id)
QUALIFY list_rank <= 50
