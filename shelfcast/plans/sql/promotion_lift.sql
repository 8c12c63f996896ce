SELECT
    sku_id,
    count(*) FILTER (promo_txn_share > 0) AS promo_weeks,
    count(*) FILTER (promo_txn_share = 0) AS regular_weeks,
    avg(units_sold) FILTER (promo_txn_share > 0) AS avg_promo_units,
    avg(units_sold) FILTER (promo_txn_share = 0) AS avg_regular_units,
    avg_promo_units / avg_regular_units AS lift
FROM weekly_demand
GROUP BY sku_id
