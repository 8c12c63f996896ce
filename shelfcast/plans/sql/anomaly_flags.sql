SELECT DISTINCT * FROM sku_inventory_flags
