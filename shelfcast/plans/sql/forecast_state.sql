WITH histories AS (
    SELECT sku_id, max(week_start) + 7 AS week_start, list(units_sold ORDER BY week_start DESC)[1:52] AS history
    FROM dense_panel
    GROUP BY sku_id
)
SELECT
    histories.*,
    coalesce(history[1], 0) AS lag1,
    coalesce(history[2], 0) AS lag2,
    coalesce(history[4], 0) AS lag4,
    coalesce(history[13], 0) AS lag13,
    coalesce(history[26], 0) AS lag26,
    coalesce(history[52], 0) AS lag52,
    list_avg(history[1:4]) AS roll4,
    list_avg(history[1:13]) AS roll13,
    list_avg(history) AS roll52,
    if(weekofyear(week_start) IN (26, 52), 0, sin(2 * pi() * weekofyear(week_start) / 52)) AS sin52,
    if(weekofyear(week_start) IN (13, 39), 0, cos(2 * pi() * weekofyear(week_start) / 52)) AS cos52,
    category_code
FROM histories
JOIN sku_catalog USING (sku_id)
