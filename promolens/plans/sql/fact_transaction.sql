SELECT COLUMNS('_id$'), transaction_date, transaction_date::DATE AS transaction_day, amount, currency, installments,
       transaction_status, transaction_type, is_3_installments, is_valid_transaction, COLUMNS('^is_invalid'),
       (customer_id IN (SELECT customer_id FROM stg_customers)) IS TRUE AS customer_exists,
       (merchant_id IN (SELECT merchant_id FROM stg_merchants)) IS TRUE AS merchant_exists,
       (card_id IN (SELECT card_id FROM stg_cards)) IS TRUE AS card_exists
FROM stg_transactions
