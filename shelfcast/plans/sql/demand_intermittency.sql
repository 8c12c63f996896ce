WITH weeks AS (
    SELECT
        *,
        (week_start - max(week_start) FILTER (units_sold > 0) OVER (PARTITION BY sku_id ORDER BY week_start)) // 7
            AS idle_weeks,
        max(week_start) FILTER (units_sold > 0) OVER (PARTITION BY sku_id) AS last_sale
    FROM dense_panel
)
SELECT
    sku_id,
    count(*) FILTER (units_sold > 0) AS selling_weeks,
    min(week_start) FILTER (units_sold > 0) AS first_sale_week,
    max(last_sale) AS last_sale_week,
    avg(CAST(idle_weeks > 0 AS INTEGER)) AS zero_share,
    max(idle_weeks) FILTER (week_start <= last_sale) AS longest_gap_weeks,
    arg_max(idle_weeks, week_start) AS weeks_since_sale
FROM weeks
GROUP BY sku_id
