SELECT campaign_id, channel, count(*) AS sends,
       count(*) FILTER (NOT in_campaign_window) AS outside_campaign,
       count(*) FILTER (NOT customer_exists) AS unknown_customer,
       count(*) FILTER (is_blocked) AS blocked_customer,
       count(*) FILTER (had_left) AS after_unsubscribe,
       count(*) FILTER (NOT in_campaign_window OR NOT customer_exists OR is_blocked OR had_left) AS unwanted
FROM (
    SELECT send.*, customer_status = 'blocked' AS is_blocked,
           EXISTS (SELECT 1 FROM stg_campaign_events e
                   WHERE e.event_type = 'unsubscribed' AND e.customer_id = send.customer_id
                     AND e.channel IS NOT DISTINCT FROM send.channel AND e.event_date < send.event_date) AS had_left
    FROM fact_campaign_event send
    LEFT JOIN stg_customers USING (customer_id)
    WHERE event_type = 'sent' AND campaign_exists
)
GROUP BY ALL
