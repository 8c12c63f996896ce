WITH frequencies AS (
    SELECT column_name, count(*) AS frequency
    FROM (
        UNPIVOT (SELECT CAST(COLUMNS(* EXCLUDE (loaded_on, remark)) AS VARCHAR) FROM raw_sales)
        ON COLUMNS(*) INTO NAME column_name VALUE cell
    )
    GROUP BY column_name, cell
),
fields AS (
    SELECT
        unnest([
            'date', 'receipt_id', 'store_id', 'sku_id', 'customer_id',
            'quantity', 'unit_price', 'total_value', 'discount_pct', 'promo_id'
        ]) AS column_name,
        (SELECT count(*) FROM sales_transactions) AS row_count
)
SELECT
    column_name,
    row_count,
    CAST(row_count - coalesce(sum(frequency), 0) AS BIGINT) AS missing_cells,
    count(frequency) AS distinct_values,
    coalesce(max(frequency), 0) AS top_value_rows
FROM fields
LEFT JOIN frequencies USING (column_name)
GROUP BY column_name, row_count
