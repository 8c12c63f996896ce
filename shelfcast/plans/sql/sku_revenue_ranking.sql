SELECT
    *,
    row_number() OVER best_first AS revenue_rank,
    sum(revenue) OVER best_first / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM sku_totals
WINDOW best_first AS (ORDER BY round(revenue, 2) DESC, sku_id)
