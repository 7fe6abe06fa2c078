SELECT DISTINCT ON (transaction_id) *
FROM cleaned_transactions
WHERE transaction_id IS NOT NULL
ORDER BY transaction_date DESC, customer_id, card_id, merchant_id, amount, currency, installments,
         transaction_status, transaction_type
