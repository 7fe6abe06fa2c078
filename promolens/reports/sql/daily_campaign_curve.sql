WITH days AS (
    SELECT campaign_id,
           unnest(generate_series(start_date, least(end_date, DATE '2024-06-01'), INTERVAL 1 DAY))::DATE AS day
    FROM stg_campaigns SEMI JOIN mart_campaign_conversion USING (campaign_id)
), purchases AS (
    SELECT campaign_id, customer_id, amount, day AS bought_on,
           min(day) OVER (PARTITION BY campaign_id, customer_id) AS converted_on
    FROM qualifying_purchases
)
SELECT days.campaign_id, day,
       (SELECT count(*) FROM mart_campaign_conversion m
        WHERE m.campaign_id = days.campaign_id AND first_sent_at::DATE <= day) AS reached_to_date,
       count(DISTINCT customer_id) FILTER (converted_on = day) AS new_converters,
       count(DISTINCT customer_id) FILTER (converted_on <= day) AS converted_to_date,
       coalesce(sum(amount) FILTER (bought_on = day), 0) AS purchase_amount,
       coalesce(sum(amount) FILTER (bought_on <= day), 0) AS amount_to_date
FROM days
LEFT JOIN purchases USING (campaign_id)
GROUP BY days.campaign_id, day
