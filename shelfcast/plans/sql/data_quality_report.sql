WITH datasets(dataset, width) AS (
    VALUES ('sku_master', 5), ('inventory_snapshot', 5), ('store_master', 3),
        ('customer_master', 4), ('promotions', 6), ('sku_inventory_flags', 4)
)
SELECT
    dataset,
    count(cells) AS "rows",
    CAST(width AS BIGINT) AS "columns",
    count(cells) - count(DISTINCT cells) AS duplicate_rows,
    CAST(coalesce(sum(len(cells) - list_count(cells)), 0) AS BIGINT) AS missing_cells
FROM datasets
LEFT JOIN dimension_cells USING (dataset)
GROUP BY dataset, width
UNION ALL
SELECT
    'inventory_fk_check', (SELECT count(*) FROM inventory_snapshot), 0, 0, CAST(coalesce(sum(row_count), 0) AS BIGINT)
FROM foreign_key_violations
WHERE check_name <> 'flag_sku'
UNION ALL
SELECT 'flag_fk_check', (SELECT count(*) FROM sku_inventory_flags), 0, 0, CAST(coalesce(sum(row_count), 0) AS BIGINT)
FROM foreign_key_violations
WHERE check_name = 'flag_sku'
