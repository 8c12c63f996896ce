SELECT
    week_start,
    sku_id,
    sum(quantity) AS units_sold,
    sum(total_value) AS revenue,
    avg(unit_price) AS avg_unit_price,
    avg(coalesce(discount_pct, 0)) AS avg_discount_pct,
    count(promo_id) / count(*) AS promo_txn_share,
    count(DISTINCT receipt_id) AS transactions,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT store_id) AS stores
FROM clean_sales
GROUP BY week_start, sku_id
