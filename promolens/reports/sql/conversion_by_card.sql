SELECT campaign_id, card_type, count(DISTINCT card_id) AS cards,
       count(DISTINCT card_id) FILTER (amount IS NOT NULL) AS converted_cards,
       count(amount) AS purchase_count, coalesce(sum(amount), 0) AS purchase_amount,
       converted_cards / cards AS conversion_rate
FROM mart_campaign_conversion
JOIN stg_cards USING (customer_id)
LEFT JOIN qualifying_purchases USING (campaign_id, customer_id, card_id)
GROUP BY campaign_id, card_type
