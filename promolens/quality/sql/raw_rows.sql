-- The rows of all seven feeds in one table, with their column names and values as lists.
SELECT feed, names, fields, nullif(trim(fields[1]), '') AS key_value
FROM (
    SELECT 'raw_customers' AS feed, [UNPACK(alias(COLUMNS(*)))] AS names, [*COLUMNS(*)] AS fields FROM raw_customers
    UNION ALL SELECT 'raw_accounts', [UNPACK(alias(COLUMNS(*)))], [*COLUMNS(*)] FROM raw_accounts
    UNION ALL SELECT 'raw_cards', [UNPACK(alias(COLUMNS(*)))], [*COLUMNS(*)] FROM raw_cards
    UNION ALL SELECT 'raw_merchants', [UNPACK(alias(COLUMNS(*)))], [*COLUMNS(*)] FROM raw_merchants
    UNION ALL SELECT 'raw_campaigns', [UNPACK(alias(COLUMNS(*)))], [*COLUMNS(*)] FROM raw_campaigns
    UNION ALL SELECT 'raw_campaign_events', [UNPACK(alias(COLUMNS(*)))], [*COLUMNS(*)] FROM raw_campaign_events
    UNION ALL SELECT 'raw_transactions', [UNPACK(alias(COLUMNS(*)))], [*COLUMNS(*)] FROM raw_transactions
)
