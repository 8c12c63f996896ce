SELECT week_start, sku_id, prediction
FROM recursive_means_from_every_week
WHERE fold_cutoff = (SELECT max(week_start) FROM dense_panel)
