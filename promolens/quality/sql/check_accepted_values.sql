SELECT feed, column_name, lower(trim(text)) AS value, count(*) AS n
FROM raw_cells
NATURAL JOIN (VALUES
    ('raw_customers', 'customer_status', ['active', 'inactive', 'blocked']),
    ('raw_customers', 'risk_segment', ['low', 'medium', 'high']),
    ('raw_accounts', 'status', ['active', 'inactive', 'blocked', 'closed']),
    ('raw_cards', 'status', ['active', 'inactive', 'blocked', 'expired']),
    ('raw_campaign_events', 'event_type', ['sent', 'opened', 'clicked']),
    ('raw_transactions', 'transaction_status', ['approved', 'pending', 'rejected', 'reversed']),
    ('raw_transactions', 'transaction_type', ['purchase', 'refund', 'withdrawal'])
) vocabulary (feed, column_name, allowed)
WHERE NOT list_contains(allowed, value)
GROUP BY ALL
