WITH offers AS (
    SELECT promo_id, start_date, end_date, category AS offered_on
    FROM (SELECT DISTINCT * REPLACE (if(isnan(discount_pct), NULL, discount_pct) AS discount_pct) FROM promotions)
    QUALIFY count(*) OVER (PARTITION BY promo_id) = 1
),
uses AS (
    SELECT
        promo_id,
        total_value,
        CAST(date AS DATE) NOT BETWEEN start_date AND end_date AS off_dates,
        category <> offered_on AS off_category
    FROM clean_sales
    JOIN offers USING (promo_id)
    LEFT JOIN sku_catalog USING (sku_id)
)
SELECT
    promo_id,
    count(*) AS line_count,
    count(*) FILTER (off_dates) AS lines_outside_dates,
    count(*) FILTER (off_category) AS lines_outside_category,
    coalesce(sum(total_value) FILTER (off_dates OR off_category), 0) AS misapplied_revenue
FROM uses
GROUP BY promo_id
