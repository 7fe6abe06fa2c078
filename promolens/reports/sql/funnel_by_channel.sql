SELECT channel, count(*) AS reached, count(*) FILTER (has_interacted) AS interacted,
       count(*) FILTER (is_converted) AS converted
FROM (SELECT DISTINCT campaign_id, customer_id, channel FROM stg_campaign_events WHERE event_type = 'sent')
NATURAL JOIN mart_campaign_conversion
WHERE campaign_id = 'PR2404A'
GROUP BY channel
