SELECT
    * REPLACE (coalesce(discount_pct, 0) AS discount_pct),
    CAST(date_trunc('week', date) AS DATE) AS week_start,
    CAST(promo_id IS NOT NULL AS INTEGER) AS promo_flag
FROM distinct_sales
WHERE date IS NOT NULL AND sku_id IS NOT NULL AND quantity > 0 AND total_value >= 0
