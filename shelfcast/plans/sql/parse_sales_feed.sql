WITH split AS (
    SELECT line_id, file_name, regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS quoted
    FROM sales_feed
    WHERE regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),){10}')
        AND raw_line <> 'date,receipt_id,store_id,sku_id,customer_id,'
            || 'quantity,unit_price,total_value,discount_pct,promo_id'
),
unquoted AS (
    SELECT *, [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN quoted] AS fields FROM split
),
typed AS (
    SELECT
        *,
        [
            if(f IN (
                '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
            ), NULL, f)
            FOR f IN fields
        ] AS texts,
        [
            if(regexp_full_match(f, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), try_cast(f AS DOUBLE), NULL)
            FOR f IN fields
        ] AS numbers
    FROM unquoted
)
SELECT
    line_id,
    file_name,
    CASE
        WHEN fields[1] NOT LIKE '0000%'
            AND regexp_full_match(fields[1], '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        THEN try_cast(fields[1] AS TIMESTAMP)
    END AS date,
    texts[2] AS receipt_id,
    texts[3] AS store_id,
    texts[4] AS sku_id,
    texts[5] AS customer_id,
    numbers[6] AS quantity,
    numbers[7] AS unit_price,
    numbers[8] AS total_value,
    numbers[9] AS discount_pct,
    texts[10] AS promo_id
FROM typed
