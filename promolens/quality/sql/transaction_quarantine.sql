SELECT transaction_id,
       array_to_string(list_where(
           ['invalid_amount', 'invalid_date', 'unknown_status', 'unknown_type',
            'no_customer', 'no_merchant', 'no_card'],
           [is_invalid_amount, is_invalid_date, transaction_status = 'unknown', transaction_type = 'unknown',
            NOT customer_exists, NOT merchant_exists, NOT card_exists]), ',') AS reasons,
       amount, is_valid_transaction
FROM fact_transaction
WHERE reasons <> ''
