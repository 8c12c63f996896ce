SELECT
    CAST(weekofyear(week_start) AS INTEGER) AS week_of_year,
    sum(units_sold) AS total_units,
    avg(units_sold) AS avg_sku_week_units
FROM weekly_demand
GROUP BY ALL
