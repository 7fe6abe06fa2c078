SELECT 'fact_transaction' AS table_name, count(*) AS row_count, coalesce(sum(amount), 0) AS amount_total
FROM fact_transaction
UNION ALL SELECT 'mart_campaign_conversion', count(*), coalesce(sum(purchase_amount), 0) FROM mart_campaign_conversion
UNION ALL SELECT 'fact_campaign_event', count(*), NULL FROM fact_campaign_event
UNION ALL SELECT 'dim_customer', count(*), NULL FROM dim_customer
UNION ALL SELECT 'dim_merchant', count(*), NULL FROM dim_merchant
