WITH trusted AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM raw_skus WHERE sku_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY sku_id) = 1
)
SELECT
    *,
    CAST(if(category IS NULL, -1, dense_rank() OVER (ORDER BY category NULLS LAST) - 1) AS INTEGER) AS category_code
FROM trusted
