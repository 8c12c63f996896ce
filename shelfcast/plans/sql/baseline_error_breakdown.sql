SELECT
    category,
    CAST((week_start - fold_cutoff) // 7 AS INTEGER) AS weeks_ahead,
    sum(units_sold) AS units_sold,
    sum(abs(units_sold - prediction)) / nullif(sum(units_sold), 0) AS model_wape,
    sum(abs(units_sold - naive52)) / nullif(sum(units_sold), 0) AS seasonal_naive_wape,
    sum(prediction) / nullif(sum(units_sold), 0) AS model_bias_ratio,
    sum(naive52) / nullif(sum(units_sold), 0) AS naive_bias_ratio
FROM baseline_backtest_predictions
JOIN sku_catalog USING (sku_id)
WHERE category IS NOT NULL
GROUP BY ALL
