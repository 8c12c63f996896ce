SELECT * REPLACE (
    if(isnan(quantity), NULL, quantity) + 0.0 AS quantity,
    if(isnan(unit_price), NULL, unit_price) + 0.0 AS unit_price,
    if(isnan(total_value), NULL, total_value) + 0.0 AS total_value,
    if(isnan(discount_pct), NULL, discount_pct) + 0.0 AS discount_pct
)
FROM sales_transactions
