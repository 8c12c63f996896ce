SELECT
    outcome,
    count(*) AS row_count,
    coalesce(sum(quantity), 0) AS quantity,
    coalesce(sum(total_value), 0) AS total_value
FROM sales_outcomes
GROUP BY outcome
