WITH cancelled AS (
    SELECT DISTINCT ON (refund.transaction_id) p.transaction_id
    FROM stg_transactions refund
    JOIN valid_purchases p USING (customer_id, merchant_id, amount)
    WHERE refund.transaction_type = 'refund' AND refund.transaction_status = 'approved' AND NOT refund.is_invalid_date
      AND p.transaction_date <= refund.transaction_date
    ORDER BY p.transaction_date DESC, p.transaction_id DESC
)
SELECT campaign_id, customer_id, purchase_count, count(*) FILTER (is_cancelled) AS refunded_count,
       sum(if(is_cancelled, 0, amount)) AS net_amount, NOT bool_and(is_cancelled) AS still_converted
FROM (SELECT *, transaction_id IN (SELECT * FROM cancelled) AS is_cancelled FROM qualifying_purchases)
GROUP BY ALL
