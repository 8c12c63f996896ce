WITH figures AS (
    SELECT
        view_name,
        count(sku_id) AS sku_count,
        coalesce(sum(sales_at_risk), 0) AS sales_at_risk,
        coalesce(sum(capital_locked), 0) AS capital_locked,
        count(*) FILTER (action = 'Reorder now') AS reorder_now_skus
    FROM score_inventory_risk
    JOIN view_members USING (sku_id)
    FULL JOIN (SELECT 'All' AS view_name) USING (view_name)
    GROUP BY view_name
)
SELECT
    *,
    format('{:,}', sku_count) AS sku_count_label,
    printf('INR %.1fM', sales_at_risk / 1e6) AS sales_at_risk_label,
    printf('INR %.1fM', capital_locked / 1e6) AS capital_locked_label,
    format('{:,}', reorder_now_skus) AS reorder_now_label
FROM figures
