WITH batch_lines AS (
    SELECT DISTINCT * EXCLUDE (remark)
    FROM raw_sales
    WHERE date IS NOT NULL AND sku_id IS NOT NULL AND quantity > 0 AND total_value >= 0
),
batch_weeks AS (
    SELECT
        loaded_on,
        CAST(date_trunc('week', date) AS DATE) AS week_start,
        sku_id,
        sum(quantity) AS units_sold,
        sum(total_value) AS revenue,
        avg(unit_price) AS avg_unit_price,
        avg(coalesce(discount_pct, 0)) AS avg_discount_pct,
        count(promo_id) / count(*) AS promo_txn_share,
        count(DISTINCT receipt_id) AS transactions,
        count(DISTINCT customer_id) AS customers,
        count(DISTINCT store_id) AS stores
    FROM batch_lines
    GROUP BY ALL
)
SELECT
    week_start,
    sku_id,
    sum(units_sold) AS units_sold,
    sum(revenue) AS revenue,
    avg(avg_unit_price) AS avg_unit_price,
    avg(avg_discount_pct) AS avg_discount_pct,
    avg(promo_txn_share) AS promo_txn_share,
    CAST(sum(transactions) AS BIGINT) AS transactions,
    CAST(sum(customers) AS BIGINT) AS customers,
    max(stores) AS stores
FROM batch_weeks
GROUP BY week_start, sku_id
