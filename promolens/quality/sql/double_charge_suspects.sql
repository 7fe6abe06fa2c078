SELECT transaction_id, lag(transaction_id) OVER alike AS previous_id, card_id, merchant_id, amount,
       date_diff('microsecond', lag(transaction_date) OVER alike, transaction_date) / 1e6 AS gap_seconds
FROM valid_purchases
WHERE card_id IS NOT NULL AND merchant_id IS NOT NULL
WINDOW alike AS (PARTITION BY card_id, merchant_id, amount, currency ORDER BY transaction_date, transaction_id)
QUALIFY gap_seconds <= 120
