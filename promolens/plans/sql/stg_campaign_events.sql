SELECT DISTINCT ON (event_id) *, list_contains(['sent', 'opened', 'clicked'], event_type) AS is_valid_event_type
FROM cleaned_campaign_events
WHERE event_id IS NOT NULL
ORDER BY event_date DESC, campaign_id, customer_id, event_type, channel
