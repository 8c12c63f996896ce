SELECT
    category,
    row_number() OVER (PARTITION BY category ORDER BY round(revenue, 2) DESC, sku_id) AS category_rank,
    sku_id,
    sku_name,
    units_sold,
    revenue,
    revenue / nullif(sum(revenue) OVER (PARTITION BY category), 0) AS revenue_share
FROM sku_totals
JOIN sku_catalog USING (sku_id)
WHERE category IS NOT NULL
QUALIFY category_rank <= 20
