SELECT DISTINCT ON (transaction_id) transaction_id, customer_id, amount, event_id, campaign_id, channel, touched_at
FROM valid_purchases
LEFT JOIN (
    SELECT transaction_id, event_id, campaign_id, channel, event_date AS touched_at
    FROM qualifying_purchases
    JOIN stg_campaign_events USING (campaign_id, customer_id)
    WHERE is_valid_event_type AND event_date <= transaction_date
) USING (transaction_id)
WHERE installments = 3
ORDER BY touched_at DESC, event_id DESC
