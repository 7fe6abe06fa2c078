SELECT merged.*,
       CASE WHEN stored.customer_id IS NULL THEN 'inserted'
            WHEN stored IS DISTINCT FROM merged THEN 'updated'
            ELSE 'unchanged' END AS action,
       (SELECT count(*) FROM fact_transaction t WHERE t.customer_id = merged.customer_id AND NOT customer_exists)
           AS repaired_transactions
FROM merged_dim_customer merged
LEFT JOIN dim_customer stored ON stored.customer_id = merged.customer_id
