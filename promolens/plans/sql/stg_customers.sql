SELECT DISTINCT ON (customer_id) *, created_at > TIMESTAMP '2024-06-01' AS is_future_created
FROM cleaned_customers
WHERE customer_id IS NOT NULL
ORDER BY created_at DESC, birth_date, gender, region, city, customer_status, risk_segment, income_range
