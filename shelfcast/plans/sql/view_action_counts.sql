SELECT view_name, action, count(*) AS count
FROM score_inventory_risk
JOIN view_members USING (sku_id)
GROUP BY view_name, action
