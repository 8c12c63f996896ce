WITH parsed AS (
    SELECT *, struct_pack(*COLUMNS(* EXCLUDE (line_id, file_name))) AS sale FROM parse_sales_feed
),
history AS (
    SELECT struct_pack(*COLUMNS(*)) AS held, true AS known FROM distinct_sales
),
classes AS (
    SELECT
        feed.file_name,
        quantity,
        CASE
            WHEN raw_line = 'date,receipt_id,store_id,sku_id,customer_id,'
                || 'quantity,unit_price,total_value,discount_pct,promo_id' THEN 'header'
            WHEN parsed.line_id IS NULL THEN 'malformed'
            WHEN (date IS NOT NULL AND sku_id IS NOT NULL AND quantity > 0 AND total_value >= 0) IS NOT TRUE
                THEN 'unusable'
            WHEN known THEN 'known'
            WHEN parsed.line_id > min(parsed.line_id) OVER (PARTITION BY sale) THEN 'repeated'
            ELSE 'new'
        END AS class
    FROM sales_feed AS feed
    LEFT JOIN parsed ON feed.line_id = parsed.line_id
    LEFT JOIN history ON sale IS NOT DISTINCT FROM held
)
SELECT
    file_name,
    count(*) FILTER (class <> 'header') AS data_lines,
    count(*) FILTER (class = 'malformed') AS malformed_lines,
    count(*) FILTER (class = 'unusable') AS unusable_lines,
    count(*) FILTER (class = 'known') AS known_lines,
    count(*) FILTER (class = 'repeated') AS repeated_lines,
    count(*) FILTER (class = 'new') AS new_lines,
    coalesce(sum(quantity) FILTER (class = 'new'), 0) AS new_units
FROM classes
GROUP BY file_name
