SELECT sku_id, sum(quantity) AS units_sold, sum(total_value) AS revenue FROM clean_sales GROUP BY sku_id
