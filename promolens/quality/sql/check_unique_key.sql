SELECT campaign_id, customer_id, channel, event_day, count(*) AS n
FROM fact_campaign_event
WHERE event_type = 'sent'
GROUP BY ALL
HAVING n > 1
