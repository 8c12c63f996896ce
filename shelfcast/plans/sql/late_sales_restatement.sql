WITH arrivals AS (
    SELECT
        * EXCLUDE (loaded_on, remark),
        CAST(date_trunc('week', date) AS DATE) AS week_start,
        min(loaded_on) AS arrival
    FROM raw_sales
    WHERE date IS NOT NULL AND sku_id IS NOT NULL AND quantity > 0 AND total_value >= 0
    GROUP BY ALL
)
SELECT
    week_start,
    coalesce(sum(quantity) FILTER (arrival IS NULL OR arrival <= week_start + 7), 0) AS first_units,
    sum(quantity) AS final_units,
    count(*) FILTER (arrival > week_start + 7) AS late_lines,
    count(DISTINCT sku_id) FILTER (arrival > week_start + 7) AS restated_skus,
    max(arrival) AS settled_on
FROM arrivals
GROUP BY week_start
