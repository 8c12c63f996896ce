SELECT DISTINCT * EXCLUDE (line_id, file_name)
FROM parse_sales_feed
WHERE date IS NOT NULL AND sku_id IS NOT NULL AND quantity > 0 AND total_value >= 0
