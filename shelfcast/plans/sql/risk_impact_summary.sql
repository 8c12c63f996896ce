SELECT
    coalesce(sum(sales_at_risk), 0) AS total_sales_at_risk,
    coalesce(sum(capital_locked), 0) AS total_capital_locked,
    count(*) FILTER (action = 'Reorder now') AS reorder_now_skus,
    count(*) FILTER (action = 'Markdown / clear') AS markdown_clear_skus,
    count(*) FILTER (action = 'Watch / volatile') AS watch_skus,
    count(*) FILTER (action = 'Healthy') AS healthy_skus
FROM score_inventory_risk
