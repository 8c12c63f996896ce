SELECT week_start, sku_id, units_sold, coalesce(prediction, 0) AS prediction, naive52, fold_cutoff
FROM (SELECT *, unnest([DATE '2025-08-04', DATE '2025-10-06', DATE '2025-11-03']) AS fold_cutoff FROM panel_with_naive)
LEFT JOIN recursive_means_from_every_week USING (fold_cutoff, week_start, sku_id)
WHERE week_start - fold_cutoff BETWEEN 7 AND 56
