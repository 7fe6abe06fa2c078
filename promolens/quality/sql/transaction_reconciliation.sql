WITH placed AS (
    SELECT if(transaction_id IS NULL, 1, 2) AS step, amount
    FROM (SELECT * FROM cleaned_transactions EXCEPT ALL SELECT * FROM stg_transactions)
    UNION ALL
    SELECT 2 + list_position([
               transaction_status <> 'approved', transaction_type <> 'purchase', is_invalid_amount, is_invalid_date,
               installments IS DISTINCT FROM 3, campaign_id IS NULL,
               transaction_date::DATE NOT BETWEEN start_date AND end_date, true], true),
           amount
    FROM stg_transactions t
    LEFT JOIN mart_campaign_conversion m ON m.customer_id = t.customer_id AND campaign_id = 'PR2404A'
)
SELECT step::INT AS step,
       ['missing_key', 'superseded', 'not_approved', 'not_purchase', 'invalid_amount', 'invalid_date',
        'not_3_installments', 'not_reached', 'outside_campaign', 'counted'][step] AS bucket,
       count(placed.step) AS row_count, coalesce(sum(amount), 0) AS amount_total
FROM range(1, 11) steps (step)
LEFT JOIN placed USING (step)
GROUP BY steps.step
