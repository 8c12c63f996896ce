WITH queues AS (
    SELECT
        sku_id,
        store_id,
        stockout_gap_units > 0 AS short,
        if(short, stockout_gap_units, overstock_excess_units) AS amount,
        sum(amount) OVER (PARTITION BY sku_id, short ORDER BY amount DESC, store_id) AS mark
    FROM store_risk_scoring
)
SELECT
    sku_id,
    sender.store_id AS from_store_id,
    receiver.store_id AS to_store_id,
    least(sender.mark, receiver.mark) - greatest(sender.mark - sender.amount, receiver.mark - receiver.amount) AS units
FROM queues AS sender
JOIN queues AS receiver USING (sku_id)
WHERE receiver.short AND NOT sender.short AND units > 1e-9
