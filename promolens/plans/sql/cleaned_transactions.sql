SELECT *,
       (amount > 0) IS NOT TRUE AS is_invalid_amount,
       (transaction_date <= TIMESTAMP '2024-06-01') IS NOT TRUE AS is_invalid_date,
       installments = 3 AS is_3_installments,
       (transaction_type, transaction_status) = ('purchase', 'approved') AND NOT (is_invalid_amount OR is_invalid_date)
           AS is_valid_transaction
FROM (
    SELECT nullif(trim(COLUMNS('_id$')), ''),
           t.moment AS transaction_date,
           paid.money AS amount,
           if(trim(r.currency) <> '', upper(trim(r.currency)), 'CLP') AS currency,
           split.whole AS installments,
           coalesce(list_intersect([lower(trim(r.transaction_status))],
                                   ['approved', 'pending', 'rejected', 'reversed'])[1], 'unknown')
               AS transaction_status,
           coalesce(list_intersect([lower(trim(r.transaction_type))],
                                   ['purchase', 'refund', 'withdrawal'])[1], 'unknown') AS transaction_type
    FROM raw_transactions r
    LEFT JOIN readable_times t ON t.text = r.transaction_date
    LEFT JOIN readable_numbers paid ON paid.text = r.amount
    LEFT JOIN readable_numbers split ON split.text = r.installments
)
