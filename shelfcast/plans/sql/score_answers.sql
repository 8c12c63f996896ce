SELECT requests.*, action IS NOT NULL AS found, sku_scorecards.* EXCLUDE (sku_id)
FROM (SELECT DISTINCT * FROM score_requests) AS requests
LEFT JOIN sku_scorecards USING (sku_id)
