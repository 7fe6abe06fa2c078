WITH rules AS (
    SELECT unnest(['official', 'known_keys', 'after_send', 'interacted', 'active_customer', 'clp_only']) AS rule,
           unnest(range(1, 7)) AS number, campaign_id, reached
    FROM campaign_metrics
)
SELECT r.campaign_id, rule, reached, count(DISTINCT customer_id) AS converted, count(amount) AS purchase_count,
       coalesce(sum(amount), 0) AS purchase_amount
FROM rules r
LEFT JOIN (SELECT * FROM qualifying_purchases JOIN stg_customers USING (customer_id)) p
       ON p.campaign_id = r.campaign_id
      AND [true, merchant_exists AND card_exists, transaction_date >= first_sent_at, has_interacted,
           customer_status = 'active', currency = 'CLP'][number]
GROUP BY ALL
