SELECT
    fold_cutoff,
    sum(units_sold) AS units_sold,
    sum(abs(units_sold - prediction)) / nullif(sum(units_sold), 0) AS model_wape,
    sum(abs(units_sold - naive52)) / nullif(sum(units_sold), 0) AS seasonal_naive_wape
FROM recursive_means_from_every_week
JOIN panel_with_naive USING (week_start, sku_id)
WHERE fold_cutoff >= (SELECT min(week_start) + 51 * 7 FROM dense_panel)
    AND fold_cutoff <= (SELECT max(week_start) - 8 * 7 FROM dense_panel)
GROUP BY fold_cutoff
