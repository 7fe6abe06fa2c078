WITH counted (check_name, violations) AS (
    SELECT concat_ws('.', relation, column_name, 'unique'),
           len(list_filter(map_values(list_histogram(keys)), lambda copies: copies > 1))
    FROM relation_keys
    UNION ALL SELECT concat_ws('.', relation, column_name, 'not_null'), len(keys) - list_count(keys) FROM relation_keys
    UNION ALL SELECT 'stg_customers.customer_status.accepted_values', count(DISTINCT customer_status)
              FROM stg_customers WHERE customer_status NOT IN ('active', 'inactive', 'blocked', 'unknown')
    UNION ALL SELECT 'stg_customers.risk_segment.accepted_values', count(DISTINCT risk_segment)
              FROM stg_customers WHERE risk_segment NOT IN ('low', 'medium', 'high', 'unknown')
    UNION ALL SELECT 'stg_transactions.transaction_status.accepted_values', count(DISTINCT transaction_status)
              FROM stg_transactions
              WHERE transaction_status NOT IN ('approved', 'pending', 'rejected', 'reversed', 'unknown')
    UNION ALL SELECT 'fact_transaction.customer_id.relationship', count(customer_id)
              FROM fact_transaction WHERE NOT customer_exists
    UNION ALL SELECT 'fact_transaction.merchant_id.relationship', count(merchant_id)
              FROM fact_transaction WHERE NOT merchant_exists
    UNION ALL SELECT 'fact_campaign_event.campaign_id.relationship', count(campaign_id)
              FROM fact_campaign_event WHERE NOT campaign_exists
    UNION ALL SELECT 'mart_campaign_conversion.campaign_id.not_null', count(*) - count(campaign_id)
              FROM mart_campaign_conversion
    UNION ALL SELECT 'mart_campaign_conversion.customer_id.not_null', count(*) - count(customer_id)
              FROM mart_campaign_conversion
    UNION ALL SELECT 'mart_campaign_conversion.campaign_id+customer_id.unique', count(*) FILTER (copies > 1)
              FROM (SELECT count(*) AS copies FROM mart_campaign_conversion GROUP BY campaign_id, customer_id)
)
SELECT check_name, if(check_name LIKE '%.relationship', 'warn', 'error') AS severity,
       coalesce(violations, 0) AS violations, if(violations > 0, severity, 'pass') AS status
FROM counted
