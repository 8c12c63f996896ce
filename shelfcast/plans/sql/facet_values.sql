SELECT *, row_number() OVER (PARTITION BY facet, view_name ORDER BY entry) AS list_rank
FROM (
    SELECT DISTINCT 'category' AS facet, 'All' AS view_name, category AS entry
    FROM sku_catalog
    WHERE category IS NOT NULL
    UNION ALL
    SELECT 'sku', view_name, sku_id FROM view_members
)
