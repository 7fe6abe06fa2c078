SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY purchase_count) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY purchase_amount) - 1) // count(*) OVER ())::INT AS monetary_score
FROM (
    SELECT customer_id, (DATE '2024-06-01' - max(day))::INT AS recency_days, count(*) AS purchase_count,
           sum(amount) AS purchase_amount
    FROM valid_purchases
    WHERE customer_exists
    GROUP BY customer_id
)
