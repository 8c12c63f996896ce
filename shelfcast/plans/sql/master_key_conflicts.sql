WITH datasets(dataset, names) AS (
    VALUES
        ('sku_master', ['sku_id', 'sku_name', 'category', 'unit_price', 'cost_price']),
        ('inventory_snapshot', ['store_id', 'sku_id', 'stock_on_hand', 'reorder_point', 'safety_stock']),
        ('store_master', ['store_id', 'store_name', 'city']),
        ('customer_master', ['customer_id', 'segment', 'city', 'updated_on']),
        ('promotions', ['promo_id', 'promo_name', 'category', 'start_date', 'end_date', 'discount_pct'])
),
described AS (
    SELECT
        dataset,
        names,
        if(dataset = 'inventory_snapshot', cells[2], cells[1]) AS key_value,
        if(dataset = 'inventory_snapshot', cells[1], NULL) AS stock_store_id,
        list(DISTINCT cells) AS descriptions
    FROM dimension_cells
    JOIN datasets USING (dataset)
    WHERE cells[1] IS NOT NULL
    GROUP BY ALL
)
SELECT
    dataset,
    key_value,
    stock_store_id,
    len(descriptions) AS versions,
    array_to_string(
        list_filter(names, lambda name, i: len(list_distinct([[cells[i]] FOR cells IN descriptions])) > 1), ','
    ) AS differing_columns
FROM described
WHERE key_value IS NOT NULL AND len(descriptions) > 1
