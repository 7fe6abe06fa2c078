SELECT campaign_id, customer_id, first_sent_at AS sent_at, opened_at, clicked_at, purchased_at,
       list_count([first_sent_at, opened_at, clicked_at, purchased_at])::INT AS depth
FROM mart_campaign_conversion m,
LATERAL (
    SELECT min(event_date) AS opened_at FROM stg_campaign_events e
    WHERE e.campaign_id = m.campaign_id AND e.customer_id = m.customer_id
      AND event_type = 'opened' AND event_date >= first_sent_at
),
LATERAL (
    SELECT min(event_date) AS clicked_at FROM stg_campaign_events e
    WHERE e.campaign_id = m.campaign_id AND e.customer_id = m.customer_id
      AND event_type = 'clicked' AND event_date >= opened_at
),
LATERAL (
    SELECT min(transaction_date) AS purchased_at FROM qualifying_purchases p
    WHERE p.campaign_id = m.campaign_id AND p.customer_id = m.customer_id AND transaction_date >= clicked_at
)
