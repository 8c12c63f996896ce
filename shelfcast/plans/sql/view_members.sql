SELECT 'All' AS view_name, sku_id FROM sku_catalog
UNION ALL
SELECT category, sku_id FROM sku_catalog WHERE category <> 'All'
