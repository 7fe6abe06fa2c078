WITH feeds AS (
    SELECT feed, count(*) AS raw_rows, count(key_value) AS keyed, count(DISTINCT key_value) AS keys
    FROM raw_rows GROUP BY feed
), links (feed, link) AS (VALUES
    ('accounts', 'customer_id'), ('cards', 'customer_id'), ('cards', 'account_id'),
    ('campaign_events', 'campaign_id'), ('campaign_events', 'customer_id'),
    ('transactions', 'customer_id'), ('transactions', 'card_id'), ('transactions', 'merchant_id')
), defects AS (
    SELECT feed, unnest(['missing_key', 'duplicate']) AS defect, unnest([raw_rows - keyed, keyed - keys]) AS n
    FROM feeds
    UNION ALL SELECT 'raw_customers', 'future_created', count(*) FROM stg_customers WHERE is_future_created
    UNION ALL SELECT 'raw_campaigns', 'invalid_date_range', count(*) FROM stg_campaigns WHERE NOT is_valid_date_range
    UNION ALL SELECT 'raw_campaign_events', 'invalid_event_type', count(*)
              FROM stg_campaign_events WHERE is_valid_event_type IS NOT TRUE
    UNION ALL SELECT 'raw_transactions', 'invalid_amount', count(*) FROM stg_transactions WHERE is_invalid_amount
    UNION ALL SELECT 'raw_transactions', 'invalid_date', count(*) FROM stg_transactions WHERE is_invalid_date
    UNION ALL SELECT 'raw_' || feed, 'orphan_' || link, count(row_key)
              FROM links LEFT JOIN check_relationships ON relation = 'stg_' || feed AND column_name = link GROUP BY ALL
)
SELECT feed, defect, n, raw_rows FROM defects JOIN feeds USING (feed)
