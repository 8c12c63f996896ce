SELECT action, count(*) AS sku_count FROM score_inventory_risk GROUP BY action
