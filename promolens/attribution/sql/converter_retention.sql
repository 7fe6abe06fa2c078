SELECT campaign_id, is_converted, week, count(DISTINCT m.customer_id) AS cohort_size,
       count(DISTINCT p.customer_id) AS buyers,
       count(DISTINCT p.customer_id) FILTER (installments = 3) AS installment_buyers,
       coalesce(sum(amount), 0) AS purchase_amount
FROM (
    SELECT *, unnest(generate_series(1, (DATE '2024-05-31' - end_date) // 7))::INT AS week
    FROM mart_campaign_conversion
) m
LEFT JOIN valid_purchases p
       ON p.customer_id = m.customer_id AND day BETWEEN end_date + 7 * week - 6 AND end_date + 7 * week
GROUP BY ALL
