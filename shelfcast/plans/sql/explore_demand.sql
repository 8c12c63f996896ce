SELECT week_start, sum(quantity) AS units_sold, sum(total_value) AS revenue, count(DISTINCT sku_id) AS active_skus
FROM clean_sales
GROUP BY week_start
