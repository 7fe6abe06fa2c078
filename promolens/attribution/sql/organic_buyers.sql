SELECT campaign_id, customer_id, count(*) AS purchase_count, sum(amount) AS purchase_amount,
       min(transaction_date) AS first_purchase_at
FROM stg_campaigns
JOIN valid_purchases ON day BETWEEN start_date AND end_date
ANTI JOIN mart_campaign_conversion USING (campaign_id, customer_id)
WHERE installments = 3 AND customer_exists
GROUP BY ALL
