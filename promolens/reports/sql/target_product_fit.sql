SELECT campaign_id, target_product, count(DISTINCT customer_id) AS reached,
       count(DISTINCT customer_id) FILTER (list_contains(held, target_product)) AS holders,
       count(DISTINCT customer_id) FILTER (m.is_converted) AS converted,
       count(DISTINCT customer_id) FILTER (card_type = target_product) AS converted_with_product,
       coalesce(sum(amount), 0) AS purchase_amount,
       coalesce(sum(amount) FILTER (card_type = target_product), 0) AS product_amount
FROM mart_campaign_conversion m
JOIN stg_campaigns USING (campaign_id)
LEFT JOIN (SELECT customer_id, list(card_type) AS held FROM stg_cards GROUP BY customer_id) USING (customer_id)
LEFT JOIN qualifying_purchases USING (campaign_id, customer_id)
LEFT JOIN (SELECT card_id, customer_id, card_type FROM stg_cards) USING (card_id, customer_id)
GROUP BY ALL
