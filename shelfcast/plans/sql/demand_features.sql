SELECT
    week_start,
    sku_id,
    units_sold,
    revenue,
    CAST(weekofyear(week_start) AS INTEGER) AS week_of_year,
    CAST(month(week_start) AS INTEGER) AS month,
    if(week_of_year IN (26, 52), 0, sin(2 * pi() * week_of_year / 52)) AS sin52,
    if(week_of_year IN (13, 39), 0, cos(2 * pi() * week_of_year / 52)) AS cos52,
    category_code,
    lag(units_sold, 1) OVER weeks AS lag1,
    lag(units_sold, 2) OVER weeks AS lag2,
    lag(units_sold, 4) OVER weeks AS lag4,
    lag(units_sold, 13) OVER weeks AS lag13,
    lag(units_sold, 26) OVER weeks AS lag26,
    lag(units_sold, 52) OVER weeks AS lag52,
    avg(units_sold) OVER (weeks ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS roll4,
    avg(units_sold) OVER (weeks ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING) AS roll13,
    avg(units_sold) OVER (weeks ROWS BETWEEN 52 PRECEDING AND 1 PRECEDING) AS roll52
FROM dense_panel
JOIN sku_catalog USING (sku_id)
WINDOW weeks AS (PARTITION BY sku_id ORDER BY week_start)
QUALIFY row_number() OVER weeks > 52
