WITH largest AS (
    SELECT view_name FROM view_members WHERE view_name <> 'All' GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
), in_category AS (
    SELECT *, row_number() OVER (ORDER BY round(priority_value, 6) DESC, sku_id) AS urgency
    FROM score_inventory_risk
    WHERE category IN (SELECT view_name FROM largest)
), shown AS (
    SELECT 'category' AS page, * FROM in_category
    UNION ALL
    SELECT 'sku', * FROM in_category WHERE urgency = 1
), entries AS (
    SELECT page, 'figures' AS panel, 'sku_count' AS entry, count(*)::DOUBLE AS amount, 1 AS place FROM shown GROUP BY 1
    UNION ALL
    SELECT page, 'figures', 'sales_at_risk', sum(sales_at_risk), 2 FROM shown GROUP BY 1
    UNION ALL
    SELECT page, 'figures', 'capital_locked', sum(capital_locked), 3 FROM shown GROUP BY 1
    UNION ALL
    SELECT page, 'figures', 'reorder_now_skus', count_if(action = 'Reorder now'), 4 FROM shown GROUP BY 1
    UNION ALL
    SELECT page, 'actions', action, count(*), -count(*) FROM shown GROUP BY page, action
    UNION ALL
    SELECT page, 'decisions', sku_id, priority_value, urgency FROM shown WHERE urgency <= 50
    UNION ALL
    SELECT unnest(['category', 'sku']), 'sku_options', sku_id, NULL, 0 FROM in_category
    UNION ALL
    SELECT page, 'history', week_start::VARCHAR, units_sold, 0
    FROM recent_weekly_demand JOIN shown USING (sku_id) WHERE page = 'sku'
    UNION ALL
    SELECT page, 'forecast', week_start::VARCHAR, prediction, 0
    FROM seasonal_naive_forecast JOIN shown USING (sku_id) WHERE page = 'sku'
)
SELECT page, panel, entry, row_number() OVER (PARTITION BY page, panel ORDER BY place, entry) AS list_rank, amount
FROM entries
