SELECT customer_id, risk_segment, num_cards,
       (SELECT count(*) FROM stg_accounts a WHERE a.customer_id = c.customer_id) AS num_accounts,
       spending.*,
       (SELECT category FROM valid_purchases p WHERE p.customer_id = c.customer_id AND merchant_exists
        GROUP BY category ORDER BY sum(amount) DESC, category LIMIT 1) AS top_category,
       response.*
FROM dim_customer c,
LATERAL (
    SELECT count(*) AS purchase_count, coalesce(sum(amount), 0) AS purchase_amount,
           coalesce(sum(amount) FILTER (installments = 3), 0) AS installment_amount,
           max(transaction_date) AS last_purchase_at
    FROM valid_purchases p WHERE p.customer_id = c.customer_id
) spending,
LATERAL (
    SELECT count(*) AS campaigns_reached, count(*) FILTER (has_interacted) AS campaigns_interacted,
           count(*) FILTER (is_converted) AS campaigns_converted
    FROM mart_campaign_conversion m WHERE m.customer_id = c.customer_id
) response
