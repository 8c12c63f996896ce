WITH trend AS (
    SELECT
        category,
        week_start,
        sum(units_sold) AS units_sold,
        sum(revenue) AS revenue,
        count(*) FILTER (dense_panel.units_sold > 0) AS active_skus
    FROM dense_panel
    WHERE category IS NOT NULL
    GROUP BY category, week_start
)
SELECT trend.*, earlier.units_sold AS units_year_ago, trend.units_sold / nullif(earlier.units_sold, 0) AS year_ratio
FROM trend
LEFT JOIN trend AS earlier ON earlier.category = trend.category AND earlier.week_start = trend.week_start - 364
