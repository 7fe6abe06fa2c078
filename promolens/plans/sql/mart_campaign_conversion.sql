SELECT campaign_id, campaign_name, customer_id, start_date, end_date, first_sent_at,
       list_contains(seen, 'sent') AS is_impacted,
       list_contains(seen, 'opened') AS has_opened,
       list_contains(seen, 'clicked') AS has_clicked,
       list_has_any(seen, ['opened', 'clicked']) AS has_interacted,
       bought.purchase_count > 0 AS is_converted,
       bought.*
FROM (
    SELECT campaign_id, customer_id, list(DISTINCT event_type) AS seen,
           min(event_date) FILTER (event_type = 'sent') AS first_sent_at
    FROM stg_campaign_events SEMI JOIN stg_customers USING (customer_id)
    GROUP BY ALL
) contact
JOIN stg_campaigns USING (campaign_id),
LATERAL (
    SELECT count(*) AS purchase_count, coalesce(sum(amount), 0) AS purchase_amount
    FROM valid_purchases p
    WHERE p.customer_id = contact.customer_id AND installments = 3 AND day BETWEEN start_date AND end_date
) bought
WHERE is_valid_date_range AND list_contains(seen, 'sent')
