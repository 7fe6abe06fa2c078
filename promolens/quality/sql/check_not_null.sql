SELECT relation, column_name, row_key
FROM (
    SELECT 'stg_transactions' AS relation, transaction_id AS row_key,
           COLUMNS(['customer_id', 'card_id', 'merchant_id', 'transaction_date', 'amount', 'installments']) IS NULL
    FROM stg_transactions
    UNION ALL BY NAME
    SELECT 'stg_campaign_events' AS relation, event_id AS row_key,
           COLUMNS(['campaign_id', 'customer_id', 'event_date', 'event_type']) IS NULL
    FROM stg_campaign_events
) UNPIVOT (is_missing FOR column_name IN (COLUMNS(* EXCLUDE (relation, row_key))))
WHERE is_missing
