SELECT * REPLACE (
    if(isnan(unit_price), NULL, unit_price) AS unit_price,
    if(isnan(cost_price), NULL, cost_price) AS cost_price
)
FROM sku_master
