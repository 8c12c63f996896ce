SELECT check_name, key_value, count(*) AS row_count
FROM (
    SELECT 'inventory_sku' AS check_name, sku_id AS key_value
    FROM inventory_snapshot AS child
    ANTI JOIN sku_master AS parent ON child.sku_id IS NOT DISTINCT FROM parent.sku_id
    UNION ALL
    SELECT 'inventory_store', store_id
    FROM inventory_snapshot AS child
    ANTI JOIN store_master AS parent ON child.store_id IS NOT DISTINCT FROM parent.store_id
    UNION ALL
    SELECT 'flag_sku', sku_id
    FROM sku_inventory_flags AS child
    ANTI JOIN sku_master AS parent ON child.sku_id IS NOT DISTINCT FROM parent.sku_id
)
GROUP BY check_name, key_value
