SELECT campaign_id, channel, count(*) AS customers, avg(hours) AS mean_hours,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM (
    SELECT campaign_id, customer_id, first(channel ORDER BY event_id) AS channel,
           min(date_diff('microsecond', first_sent_at, transaction_date)) / 3.6e9 AS hours
    FROM qualifying_purchases
    JOIN stg_campaign_events USING (campaign_id, customer_id)
    WHERE transaction_date >= first_sent_at AND event_type = 'sent' AND event_date = first_sent_at
    GROUP BY ALL
)
GROUP BY ALL
