SELECT merged.*,
       CASE WHEN stored.transaction_id IS NULL THEN 'inserted'
            WHEN stored IS DISTINCT FROM merged THEN 'updated'
            ELSE 'unchanged' END AS action
FROM (
    -- Only transactions are delivered, so the customers are still those of the first load.
    SELECT * REPLACE ((customer_id IN (SELECT customer_id FROM stg_customers)) IS TRUE AS customer_exists)
    FROM merged_fact_transaction
) merged
LEFT JOIN fact_transaction stored ON stored.transaction_id = merged.transaction_id
