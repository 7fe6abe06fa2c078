SELECT transaction_id, t.customer_id, card_id, card.customer_id AS card_owner, account.customer_id AS account_owner,
       coalesce(t.customer_id <> card_owner, false) AS foreign_card,
       coalesce(card_owner <> account_owner, false) AS foreign_account,
       coalesce(transaction_date < card.created_at, false) AS before_issue
FROM stg_transactions t
JOIN stg_cards card USING (card_id)
LEFT JOIN stg_accounts account USING (account_id)
WHERE foreign_card OR foreign_account OR before_issue
