WITH RECURSIVE steps AS (
    SELECT
        sku_id,
        week_start AS fold_cutoff,
        week_start,
        list(units_sold) OVER (PARTITION BY sku_id ORDER BY week_start DESC ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
            AS latest
    FROM dense_panel
    UNION ALL
    SELECT sku_id, fold_cutoff, week_start + 7, list_prepend(greatest(list_avg(latest), 0), latest)[1:4]
    FROM steps
    WHERE week_start < fold_cutoff + 56
)
SELECT fold_cutoff, week_start, sku_id, latest[1] AS prediction FROM steps WHERE week_start > fold_cutoff
