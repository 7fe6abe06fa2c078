WITH counted (check_name, severity, violations) AS (
    SELECT 'account_key', 'error', count(*)
    FROM (SELECT account_id FROM stg_accounts GROUP BY ALL HAVING count(account_id) > 1)
    UNION ALL SELECT 'one_card', 'warn', count(*)
              FROM (SELECT account_id FROM stg_cards GROUP BY ALL HAVING count(account_id) > 1)
    UNION ALL SELECT 'amount_present', 'error', count(*) - count(amount) FROM fact_transaction
    UNION ALL SELECT 'known_channel', 'warn', count(DISTINCT channel)
              FROM fact_campaign_event WHERE channel NOT IN ('email', 'push', 'sms', 'in_app')
    UNION ALL SELECT 'card_account', 'warn', count(account_id) FROM stg_cards ANTI JOIN stg_accounts USING (account_id)
    UNION ALL SELECT 'late_send', 'error', count(*) FROM mart_campaign_conversion WHERE first_sent_at::DATE > end_date
    UNION ALL SELECT 'email_present', 'error', NULL
)
SELECT *, CASE WHEN violations IS NULL THEN 'invalid' WHEN violations = 0 THEN 'pass' ELSE severity END AS status
FROM counted
