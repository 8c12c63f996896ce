SELECT
    fold_cutoff,
    if(week_start <= fold_cutoff, 'train', 'test') AS split,
    sku_id,
    count(*) AS week_count,
    min(week_start) AS first_week,
    max(week_start) AS last_week,
    sum(units_sold) AS units_sold
FROM (SELECT *, unnest([DATE '2025-08-04', DATE '2025-10-06', DATE '2025-11-03']) AS fold_cutoff FROM demand_features)
WHERE week_start <= fold_cutoff + 56
GROUP BY ALL
