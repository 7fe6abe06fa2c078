WITH contacts AS (
    SELECT * FROM fact_campaign_event WHERE campaign_exists AND customer_exists AND event_date <= TIMESTAMP '2024-06-01'
), judged AS (
    SELECT s.event_id, s.channel,
           count(*) FILTER (o.event_type = 'sent' AND o.event_date < s.event_date
                            AND o.event_date >= s.event_date - INTERVAL 168 HOUR) AS prior_sends,
           bool_or(o.event_type IN ('opened', 'clicked') AND o.campaign_id = s.campaign_id
                   AND o.event_date BETWEEN s.event_date AND s.event_date + INTERVAL 72 HOUR) AS is_engaged
    FROM contacts s
    JOIN contacts o USING (customer_id)
    WHERE s.event_type = 'sent'
    GROUP BY ALL
)
SELECT channel, prior_sends, count(*) AS sends, count(*) FILTER (is_engaged) AS engaged,
       engaged / sends AS engagement_rate
FROM judged
GROUP BY channel, prior_sends
