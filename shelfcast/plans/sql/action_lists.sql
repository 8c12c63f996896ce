SELECT
    action,
    row_number() OVER urgent_first AS list_rank,
    sku_id,
    sku_name,
    if(action = 'Reorder now', stockout_gap_units, overstock_excess_units) AS units,
    priority_value,
    sum(priority_value) OVER urgent_first AS cumulative_value
FROM score_inventory_risk
WHERE action IN ('Reorder now', 'Markdown / clear')
WINDOW urgent_first AS (PARTITION BY action ORDER BY round(priority_value, 6) DESC, sku_id)
