SELECT 'sku_master' AS dataset, [UNPACK(CAST(COLUMNS(*) AS VARCHAR))] AS cells FROM raw_skus
UNION ALL
SELECT 'inventory_snapshot', [UNPACK(CAST(COLUMNS(*) AS VARCHAR))] FROM raw_inventory
UNION ALL
SELECT 'store_master', [UNPACK(CAST(COLUMNS(*) AS VARCHAR))] FROM store_master
UNION ALL
SELECT 'customer_master', [UNPACK(CAST(COLUMNS(*) AS VARCHAR))] FROM customer_master
UNION ALL
SELECT 'promotions', [UNPACK(CAST(COLUMNS(*) AS VARCHAR))]
FROM (SELECT * REPLACE (if(isnan(discount_pct), NULL, discount_pct) AS discount_pct) FROM promotions)
UNION ALL
SELECT 'sku_inventory_flags', [UNPACK(CAST(COLUMNS(*) AS VARCHAR))] FROM sku_inventory_flags
