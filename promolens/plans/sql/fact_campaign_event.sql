SELECT event_id, campaign_id, customer_id, event_date, event_date::DATE AS event_day, event_type, channel,
       is_valid_event_type,
       is_valid_date_range IS NOT NULL AS campaign_exists,
       (customer_id IN (SELECT customer_id FROM stg_customers)) IS TRUE AS customer_exists,
       CASE WHEN start_date IS NULL THEN false
            WHEN event_day IS NULL THEN NULL
            WHEN event_day < start_date THEN false
            ELSE event_day <= end_date END AS in_campaign_window
FROM stg_campaign_events
LEFT JOIN stg_campaigns USING (campaign_id)
