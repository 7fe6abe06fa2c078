SELECT DISTINCT ON (account_id) *
FROM (
    SELECT nullif(trim(COLUMNS('_id$')), ''),
           lower(trim(r.account_type)) AS account_type,
           t.moment AS created_at,
           coalesce(list_intersect([lower(trim(r.status))], ['active', 'inactive', 'blocked', 'closed'])[1], 'unknown')
               AS status
    FROM raw_accounts r
    LEFT JOIN readable_times t ON t.text = r.created_at
)
WHERE account_id IS NOT NULL
ORDER BY created_at DESC, customer_id, account_type, status
