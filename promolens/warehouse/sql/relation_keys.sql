-- The key of every row of the staged and stored relations that have a single key column.
SELECT 'stg_customers' AS relation, 'customer_id' AS column_name, list(customer_id) AS keys FROM stg_customers
UNION ALL SELECT 'stg_accounts', 'account_id', list(account_id) FROM stg_accounts
UNION ALL SELECT 'stg_cards', 'card_id', list(card_id) FROM stg_cards
UNION ALL SELECT 'stg_merchants', 'merchant_id', list(merchant_id) FROM stg_merchants
UNION ALL SELECT 'stg_campaigns', 'campaign_id', list(campaign_id) FROM stg_campaigns
UNION ALL SELECT 'stg_campaign_events', 'event_id', list(event_id) FROM stg_campaign_events
UNION ALL SELECT 'stg_transactions', 'transaction_id', list(transaction_id) FROM stg_transactions
UNION ALL SELECT 'dim_customer', 'customer_id', list(customer_id) FROM dim_customer
UNION ALL SELECT 'dim_merchant', 'merchant_id', list(merchant_id) FROM dim_merchant
UNION ALL SELECT 'fact_transaction', 'transaction_id', list(transaction_id) FROM fact_transaction
UNION ALL SELECT 'fact_campaign_event', 'event_id', list(event_id) FROM fact_campaign_event
