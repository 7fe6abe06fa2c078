SELECT *, transaction_day AS day, coalesce(merchant_category, 'unknown') AS category
FROM fact_transaction
LEFT JOIN (SELECT merchant_id, merchant_name, merchant_category FROM dim_merchant) USING (merchant_id)
WHERE is_valid_transaction
