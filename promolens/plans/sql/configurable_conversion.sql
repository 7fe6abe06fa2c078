SELECT m.* EXCLUDE (is_converted, purchase_count, purchase_amount),
       count(amount) > 0 AS is_converted, count(amount) AS purchase_count, coalesce(sum(amount), 0) AS purchase_amount
FROM mart_campaign_conversion m
JOIN stg_campaigns c USING (campaign_id)
LEFT JOIN valid_purchases p
       ON p.customer_id = m.customer_id AND day BETWEEN m.start_date AND m.end_date + 21
      AND if(campaign_type = 'split_pay', installments = 3, true)
GROUP BY ALL
