SELECT campaign_id, merchant_category,
       row_number() OVER (board ORDER BY sum(amount) DESC, merchant_id)::INT AS position,
       merchant_id, merchant_name, count(DISTINCT customer_id) AS buyers, sum(amount) AS purchase_amount,
       sum(amount) / sum(sum(amount)) OVER board AS category_share
FROM qualifying_purchases
WHERE merchant_exists
GROUP BY campaign_id, merchant_category, merchant_id, merchant_name
WINDOW board AS (PARTITION BY campaign_id, merchant_category)
QUALIFY position <= 3
