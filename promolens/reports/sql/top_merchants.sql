SELECT merchant_id, merchant_name, merchant_category, count(*) AS purchase_count, sum(amount) AS purchase_amount,
       round(sum(amount) / count(*)) AS average_purchase
FROM qualifying_purchases
WHERE campaign_id = 'PR2404A' AND merchant_exists
GROUP BY ALL
ORDER BY sum(amount) DESC, merchant_id
LIMIT 10
