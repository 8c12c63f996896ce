SELECT
    sku_id,
    if(row_number() OVER weeks >= 60, greatest(sum(units_sold - naive52) OVER (weeks ROWS 7 PRECEDING), 0), NULL)
        AS shortfall
FROM panel_with_naive
WINDOW weeks AS (PARTITION BY sku_id ORDER BY week_start)
