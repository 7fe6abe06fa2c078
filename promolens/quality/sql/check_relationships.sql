WITH links AS (
    SELECT 'stg_accounts' AS relation, 'customer_id' AS column_name, account_id AS row_key, customer_id AS missing_id
    FROM stg_accounts
    UNION ALL
    SELECT 'stg_cards', unnest(['customer_id', 'account_id']), card_id, unnest([customer_id, account_id])
    FROM stg_cards
    UNION ALL
    SELECT 'stg_campaign_events', unnest(['campaign_id', 'customer_id']), event_id, unnest([campaign_id, customer_id])
    FROM stg_campaign_events
    UNION ALL
    SELECT 'stg_transactions', unnest(['customer_id', 'card_id', 'merchant_id']), transaction_id,
           unnest([customer_id, card_id, merchant_id])
    FROM stg_transactions
), known AS (
    SELECT 'customer_id' AS column_name, customer_id AS missing_id FROM stg_customers
    UNION ALL SELECT 'account_id', account_id FROM stg_accounts
    UNION ALL SELECT 'card_id', card_id FROM stg_cards
    UNION ALL SELECT 'merchant_id', merchant_id FROM stg_merchants
    UNION ALL SELECT 'campaign_id', campaign_id FROM stg_campaigns
)
SELECT * FROM links ANTI JOIN known USING (column_name, missing_id) WHERE missing_id IS NOT NULL
