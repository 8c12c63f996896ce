WITH judged AS (
    SELECT 'STOCKOUT_RISK' AS flag, risk_flag_source = 1 AS flagged, stockout_high AS signal FROM score_inventory_risk
    UNION ALL
    SELECT 'SLOW_MOVER', slow_mover_flag = 1, overstock_high FROM score_inventory_risk
)
SELECT
    flag,
    count(*) FILTER (flagged AND signal) AS both_skus,
    count(*) FILTER (flagged AND NOT signal) AS flag_only_skus,
    count(*) FILTER (NOT flagged AND signal) AS signal_only_skus,
    count(*) FILTER (NOT flagged AND NOT signal) AS neither_skus,
    both_skus / nullif(both_skus + signal_only_skus, 0) AS signal_precision,
    both_skus / nullif(both_skus + flag_only_skus, 0) AS signal_recall
FROM (SELECT unnest(['STOCKOUT_RISK', 'SLOW_MOVER']) AS flag)
LEFT JOIN judged USING (flag)
GROUP BY flag
