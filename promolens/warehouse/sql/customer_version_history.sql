WITH instants AS (
    SELECT DISTINCT ON (customer_id, created_at) *, [customer_status, risk_segment, income_range] AS tracked
    FROM merged_cleaned_customers
    WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
    ORDER BY birth_date, gender, region, city, customer_status, risk_segment, income_range
), starts AS (
    SELECT * FROM instants
    QUALIFY lag(tracked) OVER (PARTITION BY customer_id ORDER BY created_at) IS DISTINCT FROM tracked
)
SELECT customer_id, row_number() OVER in_order::INT AS version, customer_status, risk_segment, income_range,
       created_at AS valid_from, lead(created_at) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW in_order AS (PARTITION BY customer_id ORDER BY created_at)
