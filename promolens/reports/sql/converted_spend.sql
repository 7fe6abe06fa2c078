SELECT count(DISTINCT customer_id) AS converted, nullif(count(*), 0) AS purchase_count, sum(amount) AS purchase_amount,
       round(sum(amount) / count(*)) AS average_purchase
FROM qualifying_purchases
WHERE campaign_id = 'PR2404A'
