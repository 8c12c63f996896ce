SELECT
    fold_cutoff,
    8 AS horizon_weeks,
    sum(abs(units_sold - prediction)) / nullif(sum(units_sold), 0) AS model_wape,
    sum(abs(units_sold - naive52)) / nullif(sum(units_sold), 0) AS seasonal_naive_wape,
    avg(abs(units_sold - prediction)) AS model_mae,
    avg(abs(units_sold - naive52)) AS naive_mae
FROM baseline_backtest_predictions
GROUP BY fold_cutoff
